-- The earlier results as one summary per sender.
WITH parts AS (SELECT * FROM old_results)
SELECT * FROM {{merged_parts}}
