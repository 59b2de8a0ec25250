-- Per landing day, the seconds from landing to the first outcome.
WITH waits AS (
    SELECT
        (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day,
        (epoch(done_at) - epoch(landed_at))::BIGINT AS wait
    FROM {{handling_times}}
)
SELECT
    landing_day,
    count(*) AS n_files,
    count(wait) AS n_done,
    avg(wait) AS mean_wait_s,
    list(wait ORDER BY wait NULLS LAST)[ceil(0.5 * count(wait))::BIGINT] AS median_wait_s,
    list(wait ORDER BY wait NULLS LAST)[ceil(0.95 * count(wait))::BIGINT] AS p95_wait_s,
    max(wait) AS max_wait_s
FROM waits
GROUP BY landing_day
