-- What is left of each sender's amounts after ten passes that drop those beyond three deviations.
WITH RECURSIVE kept AS (
    SELECT account_sender_name, amount, 0 AS pass FROM {{finite_amounts}}
    UNION ALL
    SELECT account_sender_name, amount, pass + 1
    FROM kept
    WHERE pass < 10
    WINDOW sender AS (PARTITION BY account_sender_name)
    QUALIFY min(amount) OVER sender = max(amount) OVER sender
        OR abs(amount - avg(amount) OVER sender) <= 3 * stddev_samp(amount) OVER sender
),
passes AS (
    SELECT account_sender_name, pass, {{measures}}
    FROM kept
    GROUP BY account_sender_name, pass
)
SELECT
    account_sender_name,
    min(count_amount) AS n_kept,
    max(count_amount) - min(count_amount) AS n_dropped,
    max(mean_amount) FILTER (pass = 10) AS mean_amount,
    max(std_amount) FILTER (pass = 10) AS std_amount,
    (count(DISTINCT count_amount) - 1)::INTEGER AS n_rounds
FROM passes
GROUP BY account_sender_name
