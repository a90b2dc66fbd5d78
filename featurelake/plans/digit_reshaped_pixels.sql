-- Valid digit pixels as 28 rows of 28 values, and flattened back.
WITH valid AS (
    SELECT record_id, subset, label,
           list_transform(regexp_extract_all(hex(image_raw), '..'), lambda h: ('0x' || h)::INTEGER) AS px
    FROM digits
    WHERE height = 28 AND width = 28 AND depth = 1 AND octet_length(image_raw) = 784 AND label BETWEEN 0 AND 9
)
SELECT record_id, list_transform(range(28), lambda r: px[r * 28 + 1:r * 28 + 28]) AS image, px AS flat FROM valid
