-- Per instrument and bar date (UTC): bars, traded contracts and trades, first and last bar time.
WITH parsed AS (
    SELECT
        file_path, line_no, isin, marketsegment, securitytype,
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
)
SELECT isin, DATE '1970-01-01' + floor(epoch(gmt_datetime) / 86400)::INTEGER AS bar_date, count(*) AS bars,
       sum(numberofcontracts)::BIGINT AS contracts, sum(numberoftrades)::BIGINT AS trades,
       min(gmt_datetime) AS first_bar, max(gmt_datetime) AS last_bar
FROM parsed
WHERE isin IS NOT NULL AND gmt_datetime IS NOT NULL
GROUP BY ALL
