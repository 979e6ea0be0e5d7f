WITH used AS (
    SELECT
        *,
        greatest(distance, 0) AS metres,
        sum(least(metres, 500000)::DECIMAL(18, 6))
            OVER (PARTITION BY athlete_id, gear_id ORDER BY start_date, activity_id) AS so_far
    FROM activities
    WHERE athlete_id IS NOT NULL AND start_date IS NOT NULL AND gear_id != ''
)
SELECT
    athlete_id,
    gear_id,
    last(gear_name ORDER BY start_date, activity_id) FILTER (gear_name IS NOT NULL) AS gear_name,
    count(*) AS activities,
    sum(metres) AS distance,
    min(start_date) AS first_used,
    max(start_date) AS last_used,
    min(start_date) FILTER (so_far >= 500000) AS passed_500km_at
FROM used
GROUP BY athlete_id, gear_id
