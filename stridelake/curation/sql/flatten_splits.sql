SELECT
    activity_id, source AS unit, pos, distance, moving_time, elapsed_time, elevation_difference,
    if(moving_time > 0 AND distance > 0, 1000 * moving_time::DOUBLE / distance, NULL) AS pace_s_per_km,
    sum(coalesce(distance, 0)) OVER (PARTITION BY activity_id, source ORDER BY pos) AS distance_so_far
FROM nested_objects
WHERE source IN ('metric', 'standard')
