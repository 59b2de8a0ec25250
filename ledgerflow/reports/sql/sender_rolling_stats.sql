-- Each sender's summary over the 30 days up to each of its booking days.
WITH booked AS (
    SELECT account_sender_name, (booked_at AT TIME ZONE 'UTC')::DATE AS booked_day, amount
    FROM {{finite_amounts}}
    WHERE booked_at IS NOT NULL
)
SELECT days.account_sender_name, days.booked_day, {{measures}}
FROM (SELECT DISTINCT account_sender_name, booked_day FROM booked) AS days
JOIN booked
    ON booked.account_sender_name IS NOT DISTINCT FROM days.account_sender_name
    AND booked.booked_day BETWEEN days.booked_day - 29 AND days.booked_day
GROUP BY days.account_sender_name, days.booked_day
