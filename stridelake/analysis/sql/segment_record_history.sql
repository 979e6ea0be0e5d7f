WITH records AS (
    SELECT *
    FROM efforts
    WHERE is_public AND athlete_id IS NOT NULL AND elapsed_time > 0 AND start_date IS NOT NULL
    QUALIFY (
        elapsed_time >= min(elapsed_time) OVER (
            PARTITION BY segment_id ORDER BY start_date, elapsed_time, effort_id, activity_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ) IS NOT TRUE
)
SELECT
    segment_id,
    row_number() OVER in_order::INTEGER AS record_no,
    athlete_id, effort_id, elapsed_time,
    start_date AS set_at,
    lead(start_date) OVER in_order AS held_until,
    lag(elapsed_time) OVER in_order - elapsed_time AS improvement
FROM records
WINDOW in_order AS (PARTITION BY segment_id ORDER BY elapsed_time DESC)
