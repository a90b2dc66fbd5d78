-- Shadow scoring of distinct valid specimens by both variants: RMSE and MdAPE per variant.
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
, valid_rows AS (
    SELECT DISTINCT ON (specimen_id) specimen_id, source, TRY_CAST(tokens[1] AS DOUBLE) AS label,
           list_transform(range(1, 9), lambda k: coalesce(vals[list_position(idx, k)], 0.0)) AS features
    FROM checked WHERE valid ORDER BY specimen_id
), shadow AS (
    SELECT 'model-a' AS variant, label,
           2.5 + features[1] * 0.0 + features[2] * 0.0 + features[3] * 0.0 + features[4] * 9.0
           + features[5] * 0.0 + features[6] * 0.0 + features[7] * 0.0 + features[8] * 22.0 AS prediction
    FROM valid_rows
    UNION ALL
    SELECT 'model-b', label,
           3.0 + features[1] * 0.0 + features[2] * 0.0 + features[3] * 8.0 + features[4] * 0.0
           + features[5] * 0.0 + features[6] * 0.0 + features[7] * 0.0 + features[8] * 20.0
    FROM valid_rows
)
SELECT variant, count(*) AS "rows", sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       median(abs(label - ceil(prediction)) / label) FILTER (WHERE label <> 0) AS mdape
FROM shadow GROUP BY variant
