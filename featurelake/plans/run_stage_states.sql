-- Current state of every run stage from its latest status poll.
WITH mapped AS (
    SELECT run_id, stage, ts, raw_status, coalesce(error, '') AS error,
           CASE WHEN stage = 'etl' AND upper(trim(raw_status, E' \t\n\r')) IN ('FAILED', 'STOPPED') THEN 'Failed'
                WHEN stage = 'etl' AND upper(trim(raw_status, E' \t\n\r')) = 'SUCCEEDED' THEN 'Succeeded'
                WHEN stage = 'train' AND upper(trim(raw_status, E' \t\n\r')) IN ('FAILED', 'STOPPED') THEN 'Failed'
                WHEN stage = 'train' AND upper(trim(raw_status, E' \t\n\r')) IN ('SUCCEEDED', 'COMPLETED') THEN 'Succeeded'
                WHEN stage = 'deploy' AND upper(trim(raw_status, E' \t\n\r')) IN ('FAILED', 'OUTOFSERVICE') THEN 'Failed'
                WHEN stage = 'deploy' AND upper(trim(raw_status, E' \t\n\r')) = 'INSERVICE' THEN 'Succeeded'
                ELSE 'Running' END AS state
    FROM run_polls
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, stage
        ORDER BY ts DESC, CASE state WHEN 'Failed' THEN 2 WHEN 'Succeeded' THEN 1 ELSE 0 END DESC,
                 raw_status DESC, error DESC) AS r
    FROM mapped
)
SELECT run_id, stage, state, raw_status, ts, error FROM ranked WHERE r = 1
