-- Valid specimen lines parsed into label and 8 dense features (repeated rows kept).
WITH raw AS (
    SELECT specimen_id, source, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS body FROM specimens
), tok AS (
    SELECT *, regexp_split_to_array(body, '[ \t]+') AS tokens FROM raw
), parts AS (
    SELECT *, tokens[2:] AS tail,
           list_transform(tokens[2:], lambda t: TRY_CAST(regexp_extract(t, '^(\d+):', 1) AS INTEGER)) AS idx,
           list_transform(tokens[2:], lambda t: TRY_CAST(regexp_extract(t, ':(.*)$', 1) AS DOUBLE)) AS vals
    FROM tok
), checked AS (
    SELECT *,
           body <> ''
           AND regexp_full_match(tokens[1], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
           AND coalesce(list_bool_and(list_transform(tail, lambda t:
                   regexp_full_match(t, '\d+:[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))), true)
           AND coalesce(list_bool_and(list_transform(idx, lambda i: i BETWEEN 1 AND 8)), true)
           AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx) AS valid
    FROM parts
)
SELECT specimen_id, TRY_CAST(tokens[1] AS DOUBLE) AS label,
       list_transform(range(1, 9), lambda k: coalesce(vals[list_position(idx, k)], 0.0)) AS features
FROM checked
WHERE valid
