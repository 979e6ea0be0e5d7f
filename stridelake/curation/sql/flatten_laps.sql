SELECT
    activity_id, pos, athlete_id, id AS lap_id, lap.name, lap.start_date, lap.distance, lap.moving_time,
    lap.elapsed_time,
    if(lap.moving_time > 0 AND lap.distance > 0, lap.distance / lap.moving_time, NULL) AS speed,
    speed IS NOT NULL AND row_number() OVER (PARTITION BY activity_id ORDER BY speed DESC NULLS LAST, pos) = 1
        AS is_fastest
FROM nested_objects AS lap JOIN activities USING (activity_id)
WHERE source = 'laps'
