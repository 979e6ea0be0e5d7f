SELECT
    grouping(month_start, sport_type, location_country)::INTEGER AS rolled_up,
    month_start, sport_type, location_country,
    count(*) AS activities,
    count(DISTINCT athlete_id) AS athletes,
    sum(coalesce(a.distance, 0)) AS distance,
    sum(coalesce(a.moving_time, 0))::BIGINT AS moving_time,
    median(a.moving_time::DOUBLE) AS median_moving_time
FROM (SELECT *, date_trunc('month', local_date)::DATE AS month_start FROM activities WHERE local_date IS NOT NULL) AS a
GROUP BY CUBE (month_start, sport_type, location_country)
HAVING count(*) > 0
