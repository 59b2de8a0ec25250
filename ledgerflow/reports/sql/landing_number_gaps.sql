-- The runs of numbers between neighbouring landing numbers, and how many the ledgers hold.
WITH listed AS (SELECT {{landing_number}} AS number FROM store_objects),
recorded AS (SELECT {{landing_number}} AS number FROM {{recorded_paths}}),
gaps AS (
    SELECT lag(number, 1, -1) OVER (ORDER BY number) + 1 AS gap_start, number - 1 AS gap_end
    FROM listed
    WHERE number IS NOT NULL
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS n_missing, count(number) AS n_recorded
FROM gaps
LEFT JOIN recorded ON number BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY gap_start, gap_end
