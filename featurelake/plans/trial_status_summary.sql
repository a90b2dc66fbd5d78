-- Trials per status in each search and whether the search has finished.
SELECT search_id, count(*) AS trials,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'Stopped') AS stopped,
       count(*) FILTER (WHERE status = 'InProgress') AS in_progress,
       count(*) FILTER (WHERE status = 'InProgress') = 0 AS finished
FROM trials GROUP BY search_id
