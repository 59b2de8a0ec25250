-- Each sender's number of finite amounts above 400,000.
SELECT account_sender_name, count(*) AS n_large
FROM {{finite_amounts}}
WHERE amount > 400000
GROUP BY account_sender_name
