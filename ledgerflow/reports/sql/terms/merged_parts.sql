-- The summaries in the enclosing statement's table `parts`, as one per sender.
WITH counted AS (
    SELECT
        account_sender_name,
        CASE WHEN sum_amount IS NOT NULL AND count_amount > 0 THEN count_amount END AS n,
        CASE WHEN n IS NOT NULL THEN sum_amount END AS total,
        coalesce(std_amount, 0) AS deviation
    FROM parts
),
centred AS (
    SELECT *, total / n - sum(total) OVER sender / sum(n) OVER sender AS distance
    FROM counted
    WINDOW sender AS (PARTITION BY account_sender_name)
)
SELECT
    account_sender_name,
    sum(total) / sum(n) AS mean_amount,
    CASE WHEN sum(n) > 1
        THEN sqrt(sum((n - 1) * deviation * deviation + n * distance * distance) / (sum(n) - 1))
    END AS std_amount,
    sum(total) AS sum_amount,
    coalesce(sum(n), 0)::BIGINT AS count_amount,
    count(*) AS n_batches
FROM centred
GROUP BY account_sender_name
