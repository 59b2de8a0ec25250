-- Each file with all the files that chains of shared transaction ids lead to.
WITH RECURSIVE ids AS (SELECT DISTINCT path, txn_id FROM txn_rows),
shared AS (
    SELECT one.path, other.path AS other, txn_id
    FROM ids AS one
    JOIN ids AS other USING (txn_id)
    WHERE one.path <> other.path
),
links AS (SELECT DISTINCT path, other FROM shared),
reachable AS (
    SELECT DISTINCT path, path AS member FROM ids
    UNION
    SELECT reachable.path, links.other FROM reachable JOIN links ON links.path = reachable.member
)
SELECT
    path,
    min(member) AS group_path,
    count(*) AS group_size,
    (SELECT count(DISTINCT txn_id) FROM shared WHERE shared.path = reachable.path) AS n_shared_ids
FROM reachable
GROUP BY path
