-- Valid test records in 4 near-equal consecutive chunks by record_id.
WITH valid AS (
    SELECT record_id, subset, label, regexp_extract_all(hex(image_raw), '..') AS px
    FROM digits
    WHERE height = 28 AND width = 28 AND depth = 1 AND octet_length(image_raw) = 784 AND label BETWEEN 0 AND 9
)
SELECT record_id, ntile(4) OVER (ORDER BY record_id)::INTEGER AS chunk FROM valid WHERE subset = 'test'
