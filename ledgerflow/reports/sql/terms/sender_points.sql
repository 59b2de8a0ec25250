-- The points from which the segments of senders are learned.
SELECT
    account_sender_name,
    ln(1 + abs(avg(amount))) AS log_mean,
    ln(1 + stddev_samp(amount)) AS log_std,
    ln(count(*)) AS log_count
FROM {{finite_amounts}}
WHERE account_sender_name IS NOT NULL
GROUP BY account_sender_name
HAVING count(*) > 1
