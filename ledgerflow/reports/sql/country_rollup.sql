-- The summary per country and sender, per country, and in total.
SELECT
    CASE grouping(sender_country, account_sender_name)
        WHEN 0 THEN 'sender'
        WHEN 1 THEN 'country'
        ELSE 'total'
    END AS grain,
    sender_country,
    account_sender_name,
    {{measures}}
FROM txn_rows
GROUP BY ROLLUP (sender_country, account_sender_name)
