-- The records of the landed and the inbox text files; `fields` is null if the quoting is broken.
WITH lines AS (
    SELECT 'landed' AS area, * FROM landed_lines
    UNION ALL
    SELECT 'inbox' AS area, * FROM inbox_lines
),
stripped AS (
    SELECT
        area,
        path,
        line_pos,
        regexp_replace(
            CASE WHEN line_pos = min(line_pos) OVER (PARTITION BY area, path)
                THEN regexp_replace(line_text, '^\x{FEFF}', '')
                ELSE line_text
            END,
            '\r$',
            ''
        ) AS record
    FROM lines
)
SELECT
    *,
    row_number() OVER (PARTITION BY area, path ORDER BY line_pos) - 1 AS record_no,
    CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END,
            ''
        )
    ) END AS fields
FROM stripped
WHERE NOT regexp_full_match(record, ' *')
