SELECT
    activity_id, effort_id, pos, athlete_id, segment_id,
    row_number() OVER (PARTITION BY activity_id, segment_id ORDER BY pos)::INTEGER AS pass_no,
    start_date, elapsed_time, moving_time, distance, pr_rank
FROM efforts
