-- Valid digits as float32 feature vectors with float32 labels.
WITH valid AS (
    SELECT record_id, subset, label,
           list_transform(regexp_extract_all(hex(image_raw), '..'), lambda h: ('0x' || h)::INTEGER) AS px
    FROM digits
    WHERE height = 28 AND width = 28 AND depth = 1 AND octet_length(image_raw) = 784 AND label BETWEEN 0 AND 9
)
SELECT record_id, subset, list_transform(px, lambda x: x::FLOAT) AS features, label::FLOAT AS label FROM valid
