-- The transactions whose amount is a finite number.
SELECT * FROM txn_rows WHERE isfinite(amount)
