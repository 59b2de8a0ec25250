-- Sent half-done uploads whose finished file is in the sent ledger or in the inbox.
WITH sent AS (SELECT DISTINCT path FROM {{ledger_entries}} WHERE ledger = 'sent'),
uploads AS (
    SELECT path AS partial_path, path[1:-6] AS full_path FROM sent WHERE ends_with(path, '.csv.part')
)
SELECT *
FROM (
    SELECT
        *,
        CASE
            WHEN full_path IN (SELECT path FROM sent) THEN 'sent_twice'
            WHEN full_path IN (SELECT path FROM inbox_files) THEN 'will_resend'
        END AS finding
    FROM uploads
)
WHERE finding IS NOT NULL
