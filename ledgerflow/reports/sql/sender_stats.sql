-- Mean, sample standard deviation, sum and count of each sender's amounts.
SELECT account_sender_name, {{measures}}
FROM txn_rows
GROUP BY account_sender_name
