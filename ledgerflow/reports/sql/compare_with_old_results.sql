-- Each sender's earlier count and mean beside the new ones.
WITH earlier AS (
    SELECT account_sender_name AS name, true AS present, count_amount AS n, mean_amount AS mean
    FROM {{merge_summaries}}
),
later AS (
    SELECT account_sender_name AS name, true AS present, count(amount) AS n, avg(amount) AS mean
    FROM txn_rows
    GROUP BY name
)
SELECT
    coalesce(earlier.name, later.name) AS account_sender_name,
    CASE
        WHEN later.present IS NULL THEN 'old_only'
        WHEN earlier.present IS NULL THEN 'new_only'
        ELSE 'both'
    END AS presence,
    coalesce(earlier.n, 0) AS old_count,
    earlier.mean AS old_mean,
    coalesce(later.n, 0) AS new_count,
    later.mean AS new_mean,
    CASE WHEN abs(earlier.mean) > 1e-6 THEN later.mean / earlier.mean END AS mean_ratio
FROM earlier
FULL JOIN later ON earlier.name IS NOT DISTINCT FROM later.name
