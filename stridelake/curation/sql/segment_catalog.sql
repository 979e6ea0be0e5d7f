SELECT segment_id, copy.*, effort_count AS efforts, athletes, first_effort, last_effort
FROM (
    SELECT
        segment_id,
        last(segment ORDER BY upload_ts, activity_id, effort_id) AS copy,
        count(*) AS effort_count,
        count(DISTINCT athlete_id) AS athletes,
        min(start_date) AS first_effort,
        max(start_date) AS last_effort
    FROM efforts
    GROUP BY segment_id
)
