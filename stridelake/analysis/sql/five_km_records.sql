WITH stretches AS (
    SELECT activity_id, pos, sum(elapsed_time) OVER five::BIGINT AS seconds
    FROM nested_objects
    WHERE source = 'metric' AND distance >= 990 AND elapsed_time > 0
    WINDOW five AS (PARTITION BY activity_id ORDER BY pos RANGE BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), bests AS (
    SELECT activity_id, min(seconds) AS best_time, first(pos ORDER BY seconds, pos) AS first_pos
    FROM stretches
    GROUP BY activity_id
)
SELECT
    activity_id, athlete_id, start_date, best_time, first_pos,
    min(best_time) OVER (
        PARTITION BY athlete_id ORDER BY start_date, activity_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_best,
    (previous_best <= best_time) IS NOT TRUE AS is_record
FROM bests JOIN activities USING (activity_id)
WHERE type = 'Run' AND flagged IS NOT TRUE AND athlete_id IS NOT NULL AND start_date IS NOT NULL
