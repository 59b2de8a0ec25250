-- Consecutive names above the highest landing number, in the order of the paths.
SELECT
    path,
    'datas/data_'
        || (row_number() OVER (ORDER BY path)
            + (SELECT coalesce(max({{landing_number}}), -1) FROM store_objects))
        || '.csv' AS landing_path
FROM {{unsent_files}}
