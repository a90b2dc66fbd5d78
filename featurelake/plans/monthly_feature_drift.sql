-- Greatest gap between the value shares of each month and of all months before it, per bar feature.
WITH parsed AS (
    SELECT
        file_path, line_no, isin, marketsegment, securitytype, received_at,
        CASE WHEN regexp_full_match(startprice, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(startprice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS startprice,
        CASE WHEN regexp_full_match(maxprice, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(maxprice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS maxprice,
        CASE WHEN regexp_full_match(minprice, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(minprice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS minprice,
        CASE WHEN regexp_full_match(endprice, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(endprice, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS endprice,
        CASE WHEN regexp_full_match(numberofcontracts, '\s*[+-]?\d+\s*')
             THEN TRY_CAST(regexp_replace(numberofcontracts, '^\s+|\s+$', '', 'g') AS BIGINT) END AS numberofcontracts,
        CASE WHEN regexp_full_match(numberoftrades, '\s*[+-]?\d+\s*')
             THEN TRY_CAST(regexp_replace(numberoftrades, '^\s+|\s+$', '', 'g') AS BIGINT) END AS numberoftrades,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(time, '\d{2}:\d{2}(:\d{2})?')
             THEN try_strptime(date || ' ' || time || CASE WHEN length(time) = 5 THEN ':00' ELSE '' END,
                               '%Y-%m-%d %H:%M:%S') END AS gmt_datetime
    FROM bars
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY isin, gmt_datetime
                                 ORDER BY received_at DESC, file_path DESC, line_no DESC) AS r
    FROM parsed WHERE isin IS NOT NULL AND gmt_datetime IS NOT NULL
), bar AS (
    SELECT date_trunc('month', gmt_datetime)::DATE AS month, startprice, maxprice, minprice, endprice,
           numberofcontracts::DOUBLE AS numberofcontracts, numberoftrades::DOUBLE AS numberoftrades,
           CASE WHEN endprice <> 0 THEN (maxprice - minprice) / endprice END AS pct_change
    FROM ranked WHERE r = 1
), long AS (
    SELECT month, feature, value FROM bar UNPIVOT INCLUDE NULLS (value FOR feature IN (
        pct_change, startprice, maxprice, minprice, endprice, numberofcontracts, numberoftrades))
), compared AS (
    SELECT m.month, l.feature, l.value, count(*) FILTER (l.month = m.month) AS own,
           count(*) FILTER (l.month < m.month) AS earlier
    FROM (SELECT DISTINCT month FROM long) m JOIN long l ON l.month <= m.month
    GROUP BY ALL
), shares AS (
    SELECT *, sum(own) OVER w / sum(own) OVER f AS own_share, sum(earlier) OVER w / sum(earlier) OVER f AS earlier_share
    FROM compared WHERE value IS NOT NULL
    WINDOW f AS (PARTITION BY month, feature), w AS (PARTITION BY month, feature ORDER BY value)
), distances AS (
    SELECT month, feature, max(abs(own_share - earlier_share)) AS distance
    FROM shares WHERE NOT isnan(own_share) AND NOT isnan(earlier_share) GROUP BY ALL
)
SELECT month, feature, coalesce(sum(own) FILTER (value IS NOT NULL), 0)::BIGINT AS rows,
       coalesce(sum(earlier) FILTER (value IS NOT NULL), 0)::BIGINT AS earlier_rows,
       coalesce(sum(own) FILTER (value IS NULL), 0)::BIGINT AS nulls, any_value(distance) AS distance
FROM compared LEFT JOIN distances USING (month, feature)
WHERE month > (SELECT min(month) FROM long)
GROUP BY month, feature
