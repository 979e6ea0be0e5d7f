SELECT
    athlete_id,
    row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC)::INTEGER AS place,
    activity_id, start_date, name, sport_type
FROM activities
WHERE athlete_id IS NOT NULL AND start_date IS NOT NULL
QUALIFY place <= 10
