-- The moving seconds of every day from an athlete's first active day to the last, numbered from 0.
WITH active AS (
    SELECT athlete_id, local_date, sum(moving_time)::BIGINT AS seconds
    FROM activities
    WHERE athlete_id IS NOT NULL AND local_date IS NOT NULL AND moving_time > 0
    GROUP BY athlete_id, local_date
), calendar AS (
    SELECT athlete_id, min(local_date) AS first_day, unnest(range(max(local_date) - min(local_date) + 1)) AS day_no
    FROM active
    GROUP BY athlete_id
)
SELECT calendar.athlete_id, day_no, first_day + day_no::INTEGER AS local_date, coalesce(seconds, 0) AS load_day
FROM calendar
LEFT JOIN active ON calendar.athlete_id = active.athlete_id AND active.local_date = first_day + day_no::INTEGER
