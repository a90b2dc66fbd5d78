-- Mean softmax cross-entropy of the stand-in logits (bytes 392..401 / 25.5) per subset.
WITH valid AS (
    SELECT record_id, subset, label, regexp_extract_all(hex(image_raw), '..') AS px
    FROM digits
    WHERE height = 28 AND width = 28 AND depth = 1 AND octet_length(image_raw) = 784 AND label BETWEEN 0 AND 9
),
logits AS (
    SELECT subset, label, list_transform(px[393:402], lambda h: ('0x' || h)::INTEGER / 25.5) AS z FROM valid
)
SELECT subset, count(*) AS "rows",
       avg(list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[label + 1])
           AS cross_entropy
FROM logits GROUP BY subset
