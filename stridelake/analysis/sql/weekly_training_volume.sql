WITH weeks AS (
    SELECT
        athlete_id,
        sport_type,
        date_trunc('week', local_date)::DATE AS week_start,
        count(*) AS activities,
        sum(coalesce(distance, 0)) AS distance,
        sum(coalesce(moving_time, 0))::BIGINT AS moving_time,
        sum(coalesce(total_elevation_gain, 0)) AS total_elevation_gain,
        max(distance) AS longest_distance
    FROM activities
    WHERE athlete_id IS NOT NULL AND local_date IS NOT NULL
    GROUP BY athlete_id, sport_type, week_start
)
SELECT weeks.*, coalesce(earlier.distance, 0) AS previous_distance
FROM weeks LEFT JOIN weeks AS earlier
    ON earlier.athlete_id = weeks.athlete_id
    AND earlier.sport_type IS NOT DISTINCT FROM weeks.sport_type
    AND earlier.week_start = weeks.week_start - 7
