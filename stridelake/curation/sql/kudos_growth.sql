WITH counted AS (
    SELECT activity_id, upload_ts, kudos_count FROM snapshots WHERE kudos_count IS NOT NULL
), deadlines AS (
    SELECT activity_id, unnest([1, 7, 30]) AS age_days, start_date FROM activities WHERE start_date IS NOT NULL
)
SELECT
    activity_id,
    age_days,
    max(upload_ts) FILTER (upload_ts <= start_date + to_hours(24 * age_days)) AS observed_at,
    arg_max(kudos_count, upload_ts) FILTER (upload_ts <= start_date + to_hours(24 * age_days)) AS kudos,
    arg_max(kudos_count, upload_ts) AS final_kudos
FROM deadlines LEFT JOIN counted USING (activity_id)
GROUP BY activity_id, age_days
