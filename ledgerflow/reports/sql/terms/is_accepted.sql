-- Whether `path` has a suffix that ingestion accepts.
(ends_with(path, '.csv') OR ends_with(path, '.csv.part') OR ends_with(path, '.parquet'))
