-- What lies under the results folder, other than part files and the summary's own folder.
SELECT path, length
FROM store_objects
WHERE starts_with(path, 'results/') AND path <> 'results/result.csv' AND NOT contains(path, '/part-')
