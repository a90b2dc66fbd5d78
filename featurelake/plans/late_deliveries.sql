-- Per delivery day: bars received, bars received a day or more after their bar date, and corrected closes.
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
), flagged AS (
    SELECT floor(epoch(received_at) / 86400)::INTEGER AS delivery_unix_day,
           floor(epoch(received_at) / 86400) - floor(epoch(gmt_datetime) / 86400) >= 1 AS late,
           CASE WHEN isin IS NOT NULL AND gmt_datetime IS NOT NULL THEN
               lag(file_path) OVER w IS NOT NULL AND lag(file_path) OVER w <> file_path
               AND lag(endprice) OVER w IS DISTINCT FROM endprice END AS correction
    FROM parsed
    WINDOW w AS (PARTITION BY isin, gmt_datetime ORDER BY received_at, file_path, line_no)
)
SELECT DATE '1970-01-01' + delivery_unix_day AS delivery_day, count(*) AS bars,
       count(*) FILTER (WHERE late) AS late_bars, count(*) FILTER (WHERE correction) AS corrections
FROM flagged GROUP BY delivery_unix_day
