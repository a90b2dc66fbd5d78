-- Per run and metric: valid (non-NULL, non-NaN) point count, first and last point by (ts, step, value),
-- least value with its smallest step, and greatest value.
WITH flagged AS (
    SELECT *, value IS NOT NULL AND NOT isnan(value) AS valid FROM run_metrics
), summary AS (
    SELECT run_id, metric,
           count(*) FILTER (WHERE valid) AS valid_points,
           min({'ts': ts, 'step': step, 'value': value}) FILTER (WHERE valid) AS f,
           max({'ts': ts, 'step': step, 'value': value}) FILTER (WHERE valid) AS l,
           min({'value': value, 'step': step}) FILTER (WHERE valid) AS lo,
           max(value) FILTER (WHERE valid) AS max_value
    FROM flagged GROUP BY run_id, metric
)
SELECT run_id, metric, valid_points, f.ts AS first_ts, f.value AS first_value, l.ts AS last_ts,
       l.value AS last_value, lo.value AS min_value, lo.step AS min_step, max_value
FROM summary
