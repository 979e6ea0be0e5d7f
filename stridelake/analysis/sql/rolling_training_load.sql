SELECT
    athlete_id,
    local_date,
    load_day,
    sum(load_day) OVER (days ROWS 6 PRECEDING)::BIGINT AS load_7d,
    sum(load_day) OVER (days ROWS 27 PRECEDING)::BIGINT AS load_28d,
    if(day_no >= 27, 4 * load_7d / nullif(load_28d, 0), NULL) AS ratio
FROM daily_loads
WINDOW days AS (PARTITION BY athlete_id ORDER BY local_date)
