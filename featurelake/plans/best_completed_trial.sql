-- Best completed trial per search: least objective, ties to the lower trial_id.
WITH counting AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY objective, trial_id) AS r
    FROM trials WHERE status = 'Completed' AND objective IS NOT NULL AND NOT isnan(objective)
)
SELECT search_id, trial_id, objective,
       CASE WHEN regexp_full_match(params['learning_rate'], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(params['learning_rate']) AS DOUBLE) END AS learning_rate,
       params, model_path
FROM counting WHERE r = 1
