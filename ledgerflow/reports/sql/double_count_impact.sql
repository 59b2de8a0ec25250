-- Per sender, the rows that repeat an identified transaction, and the money in them.
WITH marked AS (
    SELECT
        account_sender_name,
        CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS finite_amount,
        txn_id IS NOT NULL AND 1 < row_number() OVER (
            PARTITION BY txn_id, account_sender_name, amount, account_receiver_name,
                sender_country, booked_at, memo
        ) AS is_extra
    FROM txn_rows
)
SELECT
    account_sender_name,
    count(*) AS n_rows,
    count(*) FILTER (is_extra) AS n_extra,
    sum(finite_amount) FILTER (is_extra) AS extra_amount,
    sum(finite_amount) FILTER (NOT is_extra) AS clean_amount
FROM marked
GROUP BY account_sender_name
HAVING bool_or(is_extra)
