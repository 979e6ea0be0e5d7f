-- Each object in one of an activity's four arrays, with its readable values typed.
WITH arrays AS (
    SELECT
        activity_id,
        unnest(['metric', 'standard', 'laps', 'efforts']) AS source,
        unnest([stored.splits_metric, stored.splits_standard, stored.laps, stored.segment_efforts]) AS text
    FROM activities
), members AS (
    SELECT activity_id, source, unnest(list) AS e, (generate_subscripts(list, 1) - 1)::INTEGER AS pos
    FROM (
        SELECT *, json_extract(valid_json.text, '$[*]') AS list
        FROM arrays JOIN valid_json USING (text)
        WHERE origin = 'array' AND kind = 'ARRAY'
    )
), converted AS (
    SELECT
        *,
        [
            if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v AS BIGINT), NULL)
            FOR v IN json_extract(e, ['$.id', '$.moving_time', '$.elapsed_time', '$.pr_rank', '$.segment.id'])
        ] AS wholes,
        [
            if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(v AS DOUBLE), NULL)
            FOR v IN json_extract(
                e, ['$.distance', '$.elevation_difference', '$.segment.distance', '$.segment.average_grade']
            )
        ] AS numbers,
        [
            if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(
                e, ['$.name', '$.start_date', '$.segment.name', '$.segment.activity_type', '$.segment.city']
            )
        ] AS texts
    FROM members
    WHERE json_type(e) = 'OBJECT'
)
SELECT
    activity_id, source, pos,
    wholes[1] AS id, wholes[2] AS moving_time, wholes[3] AS elapsed_time, wholes[4] AS pr_rank, wholes[5] AS segment_id,
    numbers[1] AS distance, numbers[2] AS elevation_difference, texts[1] AS name,
    if(
        regexp_full_match(texts[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ') AND texts[2] >= '0001',
        try_cast(texts[2] AS TIMESTAMPTZ),
        NULL
    ) AS start_date,
    {
        name: texts[3], activity_type: texts[4], distance: numbers[3], average_grade: numbers[4], city: texts[5]
    } AS segment
FROM converted
