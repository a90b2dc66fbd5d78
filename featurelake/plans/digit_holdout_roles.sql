-- The first 5,000 valid train records by record_id are validation, the rest train.
WITH valid AS (
    SELECT record_id, subset, label, regexp_extract_all(hex(image_raw), '..') AS px
    FROM digits
    WHERE height = 28 AND width = 28 AND depth = 1 AND octet_length(image_raw) = 784 AND label BETWEEN 0 AND 9
)
SELECT record_id, CASE WHEN row_number() OVER (ORDER BY record_id) <= 5000 THEN 'validation' ELSE 'train' END AS role
FROM valid WHERE subset = 'train'
