-- Softmax probabilities, top class and its probability for each multiclass reply row.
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
), z AS (
    SELECT batch_id, position::INTEGER AS position, TRY_CAST(p AS DOUBLE[]) AS z FROM multi_rows
), usable AS (
    SELECT * FROM z WHERE len(z) > 0 AND NOT list_contains(list_transform(z, lambda x: x IS NULL), true)
), probs AS (
    SELECT batch_id, position, z,
           list_transform(z, lambda x: exp(x - list_max(z))
                          / list_sum(list_transform(z, lambda y: exp(y - list_max(z))))) AS probs
    FROM usable
)
SELECT batch_id, position, probs, (list_position(z, list_max(z)) - 1)::INTEGER AS top_class,
       probs[list_position(z, list_max(z))] AS top_prob
FROM probs
