-- Every version of each bar with the time span in which it was current.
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
    SELECT *, row_number() OVER (PARTITION BY isin, gmt_datetime, received_at
                                 ORDER BY file_path DESC, line_no DESC) AS r,
           {'a': marketsegment, 'b': securitytype, 'c': startprice, 'd': maxprice, 'e': minprice, 'f': endprice,
            'g': numberofcontracts, 'h': numberoftrades} AS state
    FROM parsed WHERE isin IS NOT NULL AND gmt_datetime IS NOT NULL
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY isin, gmt_datetime ORDER BY received_at) AS before
    FROM ranked WHERE r = 1
)
SELECT isin, gmt_datetime, row_number() OVER w AS version, marketsegment, securitytype, startprice, maxprice,
       minprice, endprice, numberofcontracts, numberoftrades, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to
FROM compared WHERE before IS DISTINCT FROM state
WINDOW w AS (PARTITION BY isin, gmt_datetime ORDER BY received_at)
