SELECT
    activity_id, athlete_id, name, type, sport_type, start_date, start_date_local, distance, moving_time, elapsed_time,
    total_elevation_gain, average_speed, calories, kudos_count, start[1] AS start_lat, start[2] AS start_lng, gear_id,
    commute, private,
    count(*) OVER loads AS snapshots,
    min(upload_ts) OVER loads AS first_loaded,
    upload_ts AS last_loaded
FROM snapshots
WINDOW loads AS (PARTITION BY activity_id)
QUALIFY upload_ts = max(upload_ts) OVER loads
