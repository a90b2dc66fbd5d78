-- Accuracy of the bright-pixel stand-in prediction per subset.
WITH valid AS (
    SELECT record_id, subset, label, regexp_extract_all(hex(image_raw), '..') AS px
    FROM digits
    WHERE height = 28 AND width = 28 AND depth = 1 AND octet_length(image_raw) = 784 AND label BETWEEN 0 AND 9
)
SELECT subset, count(*) AS "rows",
       avg(CASE WHEN (len(list_filter(px, lambda p: p >= '80')) % 10) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM valid GROUP BY subset
