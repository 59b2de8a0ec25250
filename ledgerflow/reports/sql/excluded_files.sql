-- The entries of the processed and the error ledger, repeats included.
SELECT path, ledger FROM {{ledger_entries}} WHERE ledger IN ('processed', 'error')
