-- The summary of the transactions whose file is in the processed ledger.
SELECT account_sender_name, {{measures}}
FROM txn_rows
WHERE path IN (SELECT path FROM {{ledger_entries}} WHERE ledger = 'processed')
GROUP BY account_sender_name
