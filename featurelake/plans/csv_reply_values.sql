-- One numeric row per comma-separated value of text/csv scoring replies.
WITH bodies AS (
    SELECT batch_id, regexp_replace(body, '\n$', '') AS text FROM responses WHERE content_type = 'text/csv'
), tokens AS (
    SELECT batch_id, unnest(string_split(text, ',')) AS tok, generate_subscripts(string_split(text, ','), 1) - 1 AS position
    FROM bodies WHERE text <> ''
)
SELECT batch_id, position::INTEGER AS position,
       CASE WHEN lower(trim(tok, E' \t\n\r')) = 'nan' THEN 'NaN'::DOUBLE
            WHEN regexp_full_match(tok, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(tok, E' \t\n\r') AS DOUBLE) END AS value
FROM tokens
