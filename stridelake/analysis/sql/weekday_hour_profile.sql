WITH hours AS (
    SELECT
        type,
        start_date_local AS began,
        began + to_seconds(elapsed_time) AS ended,
        unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start
    FROM activities
    WHERE start_date_local IS NOT NULL AND elapsed_time BETWEEN 1 AND 604800
)
SELECT
    type,
    isodow(hour_start)::INTEGER AS weekday,
    hour(hour_start)::INTEGER AS hour_of_day,
    sum(epoch(least(ended, hour_start + INTERVAL 1 HOUR) - greatest(began, hour_start)))::BIGINT AS active_seconds,
    count(*) FILTER (began >= hour_start) AS starts
FROM hours
GROUP BY type, weekday, hour_of_day
