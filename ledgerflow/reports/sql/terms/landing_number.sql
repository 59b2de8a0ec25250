-- The landing number of `path`, or null.
try_cast(regexp_extract(path, '^datas/data_(0|[1-9]\d{0,17})\.csv$', 1) AS BIGINT)
