-- Each field of each record, with its value as an integer, a number and a time, where it is one.
SELECT
    *,
    CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS BIGINT) END AS as_integer,
    CASE WHEN regexp_full_match(field, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        AND try_cast(coalesce(nullif(regexp_extract(field, '[eE](.*)', 1), ''), '0') AS BIGINT)
            IS NOT NULL
        AND isfinite(try_cast(field AS DOUBLE))
        THEN try_cast(field AS DOUBLE)
    END AS as_number,
    CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND field >= '0001'
        THEN try_strptime(field, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'
    END AS as_time
FROM (
    SELECT
        area,
        path,
        record_no,
        len(fields) AS n_fields,
        generate_subscripts(fields, 1) AS column_no,
        unnest(fields) AS field
    FROM {{file_records}}
)
