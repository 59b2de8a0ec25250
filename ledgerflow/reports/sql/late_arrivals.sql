-- Per landing day, the rows that landed before their booking or more than a day after it.
WITH delays AS (
    SELECT
        (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day,
        amount,
        (floor(epoch_us(landed_at) / 1e6) - floor(epoch_us(booked_at) / 1e6))::BIGINT AS delay
    FROM txn_rows
)
SELECT
    landing_day,
    count(*) AS n_rows,
    count(*) FILTER (delay IS NULL) AS n_no_time,
    count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > 86400) AS n_late,
    coalesce(sum(amount) FILTER (delay > 86400 AND isfinite(amount)), 0) AS late_amount,
    max(delay) AS max_delay_s
FROM delays
GROUP BY landing_day
