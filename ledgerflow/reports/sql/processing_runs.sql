-- Outcomes grouped into runs by pauses of at least 60 seconds.
WITH paused AS (
    SELECT *, (epoch(ts) - epoch(lag(ts) OVER (ORDER BY ts, line_no)))::BIGINT AS pause
    FROM {{outcomes}}
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 60) OVER (ORDER BY ts, line_no) AS run FROM paused
)
SELECT
    min(ts) AS run_start,
    max(ts) AS run_end,
    count(*) AS n_outcomes,
    count(*) FILTER (status = 'ERROR') AS n_errors,
    count(DISTINCT path) AS n_files,
    max(pause) FILTER (pause >= 60) AS idle_before_s
FROM numbered
GROUP BY run
