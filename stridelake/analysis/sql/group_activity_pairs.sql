SELECT
    a.activity_id AS activity_a,
    b.activity_id AS activity_b,
    a.athlete_id AS athlete_a,
    b.athlete_id AS athlete_b,
    abs(epoch(a.start_date) - epoch(b.start_date))::BIGINT AS seconds_apart,
    2 * 6371000 * asin(sqrt(least(
        1,
        pow(sin(radians(b.start[1] - a.start[1]) / 2), 2)
            + cos(radians(a.start[1])) * cos(radians(b.start[1])) * pow(sin(radians(b.start[2] - a.start[2]) / 2), 2)
    ))) AS metres_apart
FROM activities AS a JOIN activities AS b USING (type)
WHERE a.activity_id < b.activity_id AND a.athlete_id != b.athlete_id AND seconds_apart <= 300 AND metres_apart <= 200
