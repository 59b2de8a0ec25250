-- The hundred largest totals in whole cents, with their running share of all senders' total.
WITH totals AS (
    SELECT
        account_sender_name,
        sum(amount::VARCHAR::DECIMAL(38, 2)) AS total,
        count(*) AS count_amount
    FROM {{finite_amounts}}
    GROUP BY account_sender_name
)
SELECT
    (row_number() OVER ranked)::INTEGER AS sender_rank,
    account_sender_name,
    total::DOUBLE AS sum_amount,
    count_amount,
    (sum(total) OVER ranked)::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS cumulative_share
FROM totals
WINDOW ranked AS (ORDER BY total DESC, account_sender_name NULLS LAST ROWS UNBOUNDED PRECEDING)
QUALIFY sender_rank <= 100
