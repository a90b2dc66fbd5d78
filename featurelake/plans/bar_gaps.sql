-- Bars whose instrument's next bar (by time, file and line) comes more than 24 hours later.
WITH parsed AS (
    SELECT file_path, line_no, isin,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(time, '\d{2}:\d{2}(:\d{2})?')
                THEN try_strptime(date || ' ' || time || CASE WHEN length(time) = 5 THEN ':00' ELSE '' END,
                                  '%Y-%m-%d %H:%M:%S') END AS gmt_datetime
    FROM bars WHERE isin IS NOT NULL
), nxt AS (
    SELECT *, lead(gmt_datetime) OVER (PARTITION BY isin ORDER BY gmt_datetime ASC NULLS FIRST, file_path, line_no)
              AS next_gmt_datetime
    FROM parsed
)
SELECT isin, file_path, line_no, gmt_datetime, next_gmt_datetime,
       (epoch_us(next_gmt_datetime) - epoch_us(gmt_datetime)) / 3600000000.0 AS gap_hours
FROM nxt
WHERE gmt_datetime IS NOT NULL
  AND (epoch_us(next_gmt_datetime) - epoch_us(gmt_datetime)) / 3600000000.0 > 24.0
