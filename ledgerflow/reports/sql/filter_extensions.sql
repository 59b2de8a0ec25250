-- The inbox files with an accepted suffix.
SELECT path, length, modification_time FROM inbox_files WHERE {{is_accepted}}
