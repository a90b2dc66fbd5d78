-- Code book of the bar feature job: per text column and distinct value, its row count and code.
WITH counts AS (
    SELECT 'marketsegment' AS col, marketsegment AS value, count(*) AS n FROM bars GROUP BY marketsegment
    UNION ALL SELECT 'isin', isin, count(*) FROM bars GROUP BY isin
    UNION ALL SELECT 'securitytype', securitytype, count(*) FROM bars GROUP BY securitytype
)
SELECT col AS "column", value, n AS "rows",
       CASE WHEN value IS NULL
            THEN (count(value) OVER (PARTITION BY col))::DOUBLE
            ELSE (row_number() OVER (PARTITION BY col, value IS NULL ORDER BY n DESC, value) - 1)::DOUBLE
       END AS code
FROM counts
