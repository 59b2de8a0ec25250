-- Each way in which the listing, the ledgers and the log can disagree about a path.
WITH entries AS {{excluded_files}},
logged AS (SELECT path, max(ts) AS last_ts FROM {{outcomes}} GROUP BY path)
SELECT path, 'both_ledgers' AS finding FROM entries GROUP BY path HAVING count(DISTINCT ledger) = 2
UNION
SELECT path, 'repeated_entry' FROM entries GROUP BY path, ledger HAVING count(*) > 1
UNION
SELECT path, 'missing_object' FROM entries ANTI JOIN store_objects USING (path)
UNION
SELECT path, 'not_logged' FROM entries ANTI JOIN logged USING (path)
UNION
SELECT path, 'not_recorded' FROM logged ANTI JOIN entries USING (path)
UNION
SELECT path, 'changed_later'
FROM logged
JOIN store_objects USING (path)
WHERE modification_time > last_ts
