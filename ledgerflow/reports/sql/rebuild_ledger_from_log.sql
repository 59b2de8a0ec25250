-- Each logged file's last outcome by line number, and its history.
SELECT
    path,
    arg_max(status, line_no) AS status,
    arg_max(ts, line_no) AS status_ts,
    min(ts) AS first_ts,
    count(*) AS n_outcomes,
    count(*) FILTER (status = 'ERROR') AS n_errors
FROM {{outcomes}}
GROUP BY path
