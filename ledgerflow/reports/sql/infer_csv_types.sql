-- The narrowest type that fits all values under each header field of each landed file.
WITH cells AS (SELECT * FROM {{file_cells}} WHERE area = 'landed')
SELECT
    header.path,
    header.column_no::INTEGER AS column_no,
    header.field AS column_name,
    CASE count(cell.field)
        WHEN 0 THEN 'string'
        WHEN count(cell.as_integer) THEN 'bigint'
        WHEN count(cell.as_number) THEN 'double'
        WHEN count(cell.as_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell.field) AS n_values
FROM cells AS header
LEFT JOIN (SELECT * FROM cells WHERE record_no > 0) AS cell USING (path, column_no, n_fields)
WHERE header.record_no = 0
GROUP BY header.path, header.column_no, header.field
