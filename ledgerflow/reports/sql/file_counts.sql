-- The landed files by state.
WITH states AS (
    SELECT
        length,
        CASE
            WHEN path IN (SELECT path FROM {{ledger_entries}} WHERE ledger = 'processed')
                THEN 'processed'
            WHEN path IN {{recorded_paths}} THEN 'error'
            ELSE 'pending'
        END AS state
    FROM store_objects
    WHERE starts_with(path, 'datas/')
)
SELECT
    count(*) AS n_landed,
    count(*) FILTER (state = 'processed') AS n_processed,
    count(*) FILTER (state = 'error') AS n_error,
    count(*) FILTER (state = 'pending') AS n_pending,
    coalesce(sum(length) FILTER (state = 'pending'), 0)::BIGINT AS pending_bytes
FROM states
