-- The recurrence written out: each day's load, faded by the days since.
SELECT
    today.athlete_id,
    today.local_date,
    today.load_day / 60 AS load_minutes,
    sum(earlier.load_day / 60 / 42 * pow(41 / 42, today.day_no - earlier.day_no)) AS fitness,
    sum(earlier.load_day / 60 / 7 * pow(6 / 7, today.day_no - earlier.day_no)) AS fatigue
FROM daily_loads AS today JOIN daily_loads AS earlier USING (athlete_id)
WHERE earlier.day_no <= today.day_no AND earlier.load_day > 0
GROUP BY today.athlete_id, today.local_date, today.load_day
