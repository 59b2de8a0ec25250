-- Each sender's exact, interpolated quartiles.
SELECT
    account_sender_name,
    count(*) AS count_amount,
    min(amount) AS min_amount,
    quantile_cont(amount, 0.25) AS q1_amount,
    quantile_cont(amount, 0.5) AS median_amount,
    quantile_cont(amount, 0.75) AS q3_amount,
    max(amount) AS max_amount
FROM {{finite_amounts}}
GROUP BY account_sender_name
