-- Metric series of the run with the most metric rows, positioned per metric by time and step.
WITH busiest AS (
    SELECT run_id FROM run_metrics GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1
)
SELECT metric, ts, step, value,
       row_number() OVER (PARTITION BY metric ORDER BY ts NULLS FIRST, step NULLS FIRST, value NULLS FIRST) AS position
FROM run_metrics WHERE run_id = (SELECT run_id FROM busiest)
