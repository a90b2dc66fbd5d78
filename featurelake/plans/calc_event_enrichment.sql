-- Calculation events that are JSON objects: A, B, D, S = A + B, and the text with the result nested.
WITH docs AS (
    SELECT event_id, body FROM payloads
    WHERE source = 'calc' AND coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT', false)
), typed AS (
    SELECT event_id, body,
           CASE WHEN try(json_type(body, '$.A')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(try(json_extract_string(body, '$.A')) AS BIGINT) END AS "A",
           CASE WHEN try(json_type(body, '$.B')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(try(json_extract_string(body, '$.B')) AS BIGINT) END AS "B",
           CASE WHEN try(json_type(body, '$.D')) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(try(json_extract_string(body, '$.D')) AS BIGINT) END AS "D",
           regexp_replace(regexp_replace(regexp_replace(body, '^\s+|\s+$', '', 'g'), '\}$', ''), '\s+$', '') AS inner_text
    FROM docs
), summed AS (
    SELECT *, try("A" + "B") AS "S" FROM typed
)
SELECT event_id, "A", "B", "D", "S",
       inner_text || CASE WHEN suffix(inner_text, '{') THEN '' ELSE ',' END
                  || '"S_state1":{"S":' || coalesce("S"::VARCHAR, 'null') || '}}' AS enriched
FROM summed
