-- Good and bad bar lines per delivered file, with the count of each reason.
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
)
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE isin IS NULL OR gmt_datetime IS NULL
                        OR startprice IS NULL OR maxprice IS NULL OR minprice IS NULL OR endprice IS NULL
                        OR numberofcontracts IS NULL OR numberoftrades IS NULL) AS bad_lines,
       count(*) FILTER (WHERE isin IS NULL) AS missing_isin,
       count(*) FILTER (WHERE gmt_datetime IS NULL) AS bad_time,
       count(*) FILTER (WHERE startprice IS NULL OR maxprice IS NULL OR minprice IS NULL OR endprice IS NULL) AS bad_price,
       count(*) FILTER (WHERE numberofcontracts IS NULL OR numberoftrades IS NULL) AS bad_count
FROM parsed GROUP BY file_path
