-- Whether each landed file has the standard header and only well-formed data records.
SELECT
    path,
    header_ok,
    count(*) FILTER (record_no > 0) AS n_rows,
    CASE WHEN header_ok THEN count(fault) FILTER (record_no > 0) END AS n_bad,
    CASE WHEN n_bad = 0 THEN 'PROCESSED' ELSE 'ERROR' END AS status
FROM (
    SELECT path, coalesce(header_ok, false) AS header_ok, record_no, fault
    FROM (SELECT DISTINCT path FROM landed_lines)
    LEFT JOIN (SELECT * FROM {{typed_records}} WHERE area = 'landed') USING (path)
)
GROUP BY path, header_ok
