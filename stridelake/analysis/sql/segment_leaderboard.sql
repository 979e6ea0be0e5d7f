WITH bests AS (
    SELECT *
    FROM efforts
    WHERE is_public AND athlete_id IS NOT NULL AND elapsed_time > 0
    QUALIFY row_number() OVER (PARTITION BY segment_id, athlete_id ORDER BY elapsed_time, effort_id, activity_id) = 1
)
SELECT
    segment_id,
    athlete_id,
    rank() OVER (field ORDER BY elapsed_time)::INTEGER AS place,
    activity_id, effort_id, elapsed_time,
    elapsed_time - min(elapsed_time) OVER field AS behind,
    count(*) OVER field AS field_size
FROM bests
WINDOW field AS (PARTITION BY segment_id)
QUALIFY place <= 10
