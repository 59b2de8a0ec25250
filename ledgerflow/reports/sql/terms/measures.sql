-- The four measures of `amount`. DuckDB's deviation refuses values that are not finite.
avg(amount) AS mean_amount,
CASE
    WHEN count(amount) > 1 AND NOT bool_and(isfinite(amount)) THEN 'nan'::DOUBLE
    ELSE stddev_samp(amount) FILTER (isfinite(amount))
END AS std_amount,
sum(amount) AS sum_amount,
count(amount) AS count_amount
