-- The pending files, oldest first, in batches of 10 MiB.
SELECT
    path,
    length,
    (sum(length) OVER (ORDER BY modification_time, path) - length)::BIGINT AS bytes_before,
    bytes_before // 10485760 AS batch_no
FROM {{pending_files}}
