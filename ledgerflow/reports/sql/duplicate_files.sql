-- Landed files whose lists of records are equal.
WITH files AS (
    SELECT path, list(record ORDER BY record_no) AS records, count(*) - 1 AS n_rows
    FROM {{file_records}}
    WHERE area = 'landed'
    GROUP BY path
)
SELECT path, min(path) OVER copies AS first_path, count(*) OVER copies AS n_files, n_rows
FROM files
WHERE n_rows > 0
WINDOW copies AS (PARTITION BY records)
QUALIFY n_files > 1
