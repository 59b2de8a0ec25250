-- The landed files that no ledger records.
SELECT path, length, modification_time
FROM store_objects
WHERE starts_with(path, 'datas/') AND path NOT IN {{recorded_paths}}
