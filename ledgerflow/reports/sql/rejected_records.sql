-- The data records that are malformed or lie under another header than the standard one.
SELECT
    path,
    line_pos,
    CASE WHEN header_ok THEN fault ELSE 'header' END AS reason,
    record AS record_text
FROM {{typed_records}}
WHERE area = 'landed' AND record_no > 0 AND reason IS NOT NULL
