-- The first 20 raw bars by (received_at, file_path, line_no), with their position.
WITH ordered AS (
    SELECT row_number() OVER (ORDER BY received_at, file_path, line_no) AS position, * FROM bars
)
SELECT position, file_path, line_no, marketsegment, isin, securitytype, startprice, maxprice, minprice, endprice,
       numberofcontracts, numberoftrades, date, time, received_at
FROM ordered WHERE position BETWEEN 1 AND 20
