-- Landings and completions per hour, and what was still waiting at the end of each.
WITH files AS {{handling_times}},
events AS (
    SELECT landed_at AS time, 1 AS step, length FROM files
    UNION ALL
    SELECT done_at, -1, length FROM files WHERE done_at IS NOT NULL
)
SELECT
    date_trunc('hour', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (step = 1) AS n_landed,
    count(*) FILTER (step = -1) AS n_done,
    (sum(sum(step)) OVER (ORDER BY hour_start))::BIGINT AS backlog_files,
    (sum(sum(step * length)) OVER (ORDER BY hour_start))::BIGINT AS backlog_bytes
FROM events
GROUP BY hour_start
