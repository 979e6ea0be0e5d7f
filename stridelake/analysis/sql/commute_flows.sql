WITH trips AS (
    SELECT *, [floor(degrees::VARCHAR::DECIMAL(30, 20) * 100)::INTEGER FOR degrees IN start || finish] AS cells
    FROM activities
    WHERE commute AND start IS NOT NULL AND finish IS NOT NULL
)
SELECT
    cells[1] AS from_lat, cells[2] AS from_lng, cells[3] AS to_lat, cells[4] AS to_lng,
    count(*) AS trips,
    count(DISTINCT athlete_id) AS athletes,
    median(elapsed_time::DOUBLE) FILTER (elapsed_time > 0) AS median_elapsed_time,
    (SELECT count(*) FROM trips AS back WHERE back.cells = there.cells[3:] || there.cells[:2]) AS return_trips
FROM trips AS there
GROUP BY cells
