WITH timed AS (
    SELECT
        *,
        start_date + to_seconds(elapsed_time) AS end_date,
        max(end_date) OVER (
            PARTITION BY athlete_id ORDER BY start_date, activity_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS last_end
    FROM activities
    WHERE athlete_id IS NOT NULL AND start_date IS NOT NULL AND type IS NOT NULL AND elapsed_time BETWEEN 1 AND 604800
), placed AS (
    SELECT
        *,
        max(if(start_date <= last_end + to_seconds(1800), NULL, start_date))
            OVER (PARTITION BY athlete_id ORDER BY start_date, activity_id) AS session_start
    FROM timed
)
SELECT
    athlete_id,
    session_start,
    max(end_date) AS session_end,
    count(*) AS activities,
    list(DISTINCT type ORDER BY type) AS types,
    sum(coalesce(distance, 0)) AS distance
FROM placed
GROUP BY athlete_id, session_start
HAVING count(DISTINCT type) > 1
