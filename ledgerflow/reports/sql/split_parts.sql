-- The inbox's CSV files in parts of 1,000 data records.
SELECT
    path[1:-5] || '_part_' || ((record_no - 1) // 1000 + 1) || '.csv' AS part_name,
    count(*) AS n_rows,
    arg_min(record, record_no) AS first_record,
    arg_max(record, record_no) AS last_record
FROM {{file_records}}
WHERE area = 'inbox' AND ends_with(path, '.csv') AND record_no > 0
GROUP BY part_name
