-- Each landed file with its landing time and its first outcome since then.
WITH landed AS (
    SELECT path, length, date_trunc('second', modification_time) AS landed_at
    FROM store_objects
    WHERE starts_with(path, 'datas/')
)
SELECT landed.path, length, landed_at, min(ts) AS done_at
FROM landed
LEFT JOIN {{outcomes}} AS outcome ON outcome.path = landed.path AND ts >= landed_at
GROUP BY ALL
