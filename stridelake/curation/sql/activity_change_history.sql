WITH marked AS (
    SELECT
        activity_id, upload_ts, name, sport_type, stored.distance, gear_id, stored.visibility,
        to_json([name, sport_type, stored.distance, gear_id, stored.visibility]) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY activity_id ORDER BY upload_ts) AS is_change
    FROM snapshots
), numbered AS (
    SELECT *, sum(is_change::INTEGER) OVER (PARTITION BY activity_id ORDER BY upload_ts)::INTEGER AS version FROM marked
)
SELECT
    activity_id,
    version,
    min(upload_ts) AS valid_from,
    lead(min(upload_ts)) OVER (PARTITION BY activity_id ORDER BY version) AS valid_to,
    name, sport_type, distance, gear_id, visibility,
    count(*) AS snapshots
FROM numbered
GROUP BY activity_id, version, name, sport_type, distance, gear_id, visibility
