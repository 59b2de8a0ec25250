-- The route of each inbox file.
SELECT path, length, CASE WHEN length > 1048576000 THEN 'chunk' ELSE 'whole' END AS route
FROM inbox_files
