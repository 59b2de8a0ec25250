-- Every log line, with its parts if it is a complete entry.
WITH matched AS (
    SELECT
        line_no,
        line_text,
        regexp_extract(
            line_text,
            '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \(utc\) :: (.*) :: (.*)$',
            ['ts', 'filename', 'message']
        ) AS part
    FROM log_lines
),
timed AS (
    SELECT
        *,
        CASE WHEN part.filename <> '' AND part.message <> '' AND part.ts >= '0001'
            THEN try_strptime(part.ts, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'
        END AS ts
    FROM matched
)
SELECT
    line_no,
    line_text,
    ts,
    CASE WHEN ts IS NOT NULL THEN part.filename END AS filename,
    CASE WHEN ts IS NOT NULL THEN part.message END AS message
FROM timed
