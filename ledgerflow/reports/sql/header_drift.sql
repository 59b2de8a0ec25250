-- The distinct headers of the landed files, compared with the standard one.
WITH files AS (
    SELECT
        record AS header,
        coalesce(fields, []) AS names,
        {{standard_names}} AS standard,
        count(*) OVER (PARTITION BY path) - 1 AS n_rows
    FROM {{file_records}}
    WHERE area = 'landed'
    QUALIFY record_no = 0
)
SELECT
    header,
    CASE
        WHEN names IS NOT DISTINCT FROM standard THEN 'standard'
        WHEN list_sort(names) IS NOT DISTINCT FROM list_sort(standard) THEN 'reordered'
        ELSE 'different'
    END AS verdict,
    count(*) AS n_files,
    sum(n_rows)::BIGINT AS n_rows,
    (7 - len(list_filter(standard, lambda name: list_contains(names, name))))::INTEGER AS n_missing,
    (len(names) - len(list_filter(names, lambda name: list_contains(standard, name))))::INTEGER
        AS n_extra
FROM files
GROUP BY header, names, standard
