-- Nulls, distinct values, the commonest and the longest value of each transaction column.
WITH cells AS (
    SELECT
        unnest({{standard_names}}) AS column_name,
        unnest([
            txn_id::VARCHAR,
            account_sender_name,
            CASE WHEN amount = 0 THEN '0' WHEN isnan(amount) THEN 'nan' ELSE amount::VARCHAR END,
            account_receiver_name,
            sender_country,
            epoch_us(booked_at)::VARCHAR,
            memo
        ]) AS cell
    FROM txn_rows
),
counted AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(max(n) FILTER (cell IS NULL), 0) AS n_null,
    count(cell) AS n_distinct,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    (max(length(cell)) FILTER (column_name NOT IN ('txn_id', 'amount', 'booked_at')))::INTEGER
        AS max_chars
FROM (SELECT unnest({{standard_names}}) AS column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
