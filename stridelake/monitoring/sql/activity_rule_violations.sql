WITH broken_arrays AS (
    SELECT activity_id
    FROM (
        SELECT
            activity_id,
            unnest([stored.segment_efforts, stored.splits_metric, stored.splits_standard, stored.laps]) AS text
        FROM activities
    )
    WHERE text IS NOT NULL AND text NOT IN (SELECT text FROM valid_json WHERE origin = 'array' AND kind = 'ARRAY')
), checked AS (
    SELECT
        activity_id,
        unnest([
            if(athlete_id IS NULL, 'no_athlete', NULL),
            if(start_date IS NULL OR start_date_local IS NULL, 'bad_start', NULL),
            if(distance >= 0, NULL, 'bad_distance'),
            if(moving_time BETWEEN 1 AND elapsed_time, NULL, 'bad_duration'),
            if(epoch(start_date_local) - epoch(start_date) != utc_offset, 'offset_mismatch', NULL),
            if(stored.start_latlng != '[]' AND start IS NULL, 'bad_position', NULL),
            if(activity_id IN (FROM broken_arrays), 'broken_array', NULL)
        ]) AS rule,
        athlete_id,
        upload_ts
    FROM activities
)
SELECT * FROM checked WHERE rule IS NOT NULL
