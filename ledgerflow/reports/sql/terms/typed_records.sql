-- Every record, read by position, with its file's header check and its own first fault.
WITH typed AS (
    SELECT
        area,
        path,
        record_no,
        max(as_integer) FILTER (column_no = 1) AS txn_id,
        max(as_number) FILTER (column_no = 3) AS amount,
        max(as_time) FILTER (column_no = 6) AS booked_at
    FROM {{file_cells}}
    GROUP BY ALL
)
SELECT
    area,
    path,
    line_pos,
    record_no,
    record,
    txn_id,
    fields[2] AS account_sender_name,
    amount,
    fields[4] AS account_receiver_name,
    fields[5] AS sender_country,
    booked_at,
    fields[7] AS memo,
    bool_or(record_no = 0 AND fields IS NOT DISTINCT FROM {{standard_names}})
        OVER (PARTITION BY area, path) AS header_ok,
    CASE
        WHEN len(fields) IS DISTINCT FROM 7 THEN 'fields'
        WHEN fields[1] IS NOT NULL AND txn_id IS NULL THEN 'txn_id'
        WHEN fields[3] IS NOT NULL AND amount IS NULL THEN 'amount'
        WHEN fields[6] IS NOT NULL AND booked_at IS NULL THEN 'booked_at'
    END AS fault
FROM {{file_records}}
LEFT JOIN typed USING (area, path, record_no)
