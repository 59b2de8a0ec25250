-- Files, bytes and unsent work under each prefix of a path that ends in a slash.
WITH prefixes AS (
    SELECT
        left(path, unnest(range(1, length(path) + 1))) AS folder,
        length,
        path IN (SELECT path FROM {{unsent_files}}) AS is_unsent
    FROM inbox_files
)
SELECT
    folder,
    count(*) AS n_files,
    sum(length)::BIGINT AS total_bytes,
    count(*) FILTER (is_unsent) AS n_unsent,
    coalesce(sum(length) FILTER (is_unsent), 0)::BIGINT AS unsent_bytes
FROM prefixes
WHERE ends_with(folder, '/')
GROUP BY folder
