-- Rows of JSON scoring replies: score and predicted label (binary) or a probability list (multiclass).
WITH r AS (
    SELECT batch_id, content_type, body FROM responses
    WHERE content_type IN ('application/json', 'application/json;probs') AND coalesce(json_valid(body), false)
), bin AS (
    SELECT batch_id, try(json_extract(body, '$.predictions[*]')) AS items FROM r
    WHERE content_type = 'application/json' AND try(json_type(body)) = 'OBJECT'
      AND try(json_type(body, '$.predictions')) = 'ARRAY'
), multi AS (
    SELECT batch_id, try(json_extract(body, '$[*]')) AS items FROM r
    WHERE content_type = 'application/json;probs' AND try(json_type(body)) = 'ARRAY'
), bin_rows AS (
    SELECT batch_id, unnest(items) AS p, generate_subscripts(items, 1) - 1 AS position FROM bin
), multi_rows AS (
    SELECT batch_id, unnest(items) AS p, generate_subscripts(items, 1) - 1 AS position FROM multi
)
SELECT batch_id, position::INTEGER AS position, TRY_CAST(json_extract(p, '$.score') AS DOUBLE) AS score,
       TRY_CAST(json_extract(p, '$.predicted_label') AS DOUBLE) AS predicted_label,
       NULL::DOUBLE[] AS probabilities
FROM bin_rows
UNION ALL
SELECT batch_id, position::INTEGER, NULL, NULL, TRY_CAST(p AS DOUBLE[]) FROM multi_rows
