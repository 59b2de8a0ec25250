-- Transactions more than three standard deviations from their sender's mean.
SELECT
    txn_id,
    account_sender_name,
    amount,
    path,
    (amount - avg(amount) OVER sender) / stddev_samp(amount) OVER sender AS z_score
FROM {{finite_amounts}}
WINDOW sender AS (PARTITION BY account_sender_name)
QUALIFY min(amount) OVER sender < max(amount) OVER sender AND abs(z_score) > 3
