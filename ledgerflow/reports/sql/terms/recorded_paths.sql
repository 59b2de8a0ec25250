-- The paths in the processed or the error ledger.
SELECT DISTINCT path FROM {{ledger_entries}} WHERE ledger IN ('processed', 'error')
