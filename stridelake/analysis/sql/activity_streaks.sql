WITH days AS (
    SELECT *, local_date - dense_rank() OVER (PARTITION BY athlete_id ORDER BY local_date)::INTEGER AS streak
    FROM activities
    WHERE athlete_id IS NOT NULL AND local_date IS NOT NULL
), streaks AS (
    SELECT
        athlete_id,
        min(local_date) AS first_day,
        max(local_date) AS last_day,
        count(DISTINCT local_date)::INTEGER AS day_count,
        count(*) AS activities
    FROM days
    GROUP BY athlete_id, streak
)
SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY day_count DESC, first_day) = 1 AS is_longest
FROM streaks
WHERE day_count >= 2
