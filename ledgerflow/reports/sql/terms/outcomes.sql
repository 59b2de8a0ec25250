-- The log entries that say PROCESSED or ERROR.
SELECT line_no, ts, filename AS path, message AS status
FROM {{log_entries}}
WHERE message IN ('PROCESSED', 'ERROR')
