-- Every bronze row with its readable values typed, and the row as it is in the struct "stored".
WITH forms AS (
    SELECT
        '-?(0|[1-9][0-9]*)' AS integer_form,
        integer_form || '(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS number_form,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ' AS time_form,
        '\s*\[\s*' || number_form || '\s*,\s*' || number_form || '\s*\]\s*' AS pair_form
), converted AS (
    SELECT
        stored,
        athlete.text AS athlete,
        gear.text AS gear,
        [
            if(regexp_full_match(t, integer_form), try_cast(t AS BIGINT), NULL)
            FOR t IN [id, moving_time, elapsed_time, kudos_count]
        ] AS wholes,
        [
            if(regexp_full_match(t, number_form) AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)
            FOR t IN [distance, total_elevation_gain, average_speed, calories, utc_offset]
        ] AS numbers,
        [
            if(regexp_full_match(t, time_form) AND t >= '0001', try_cast(t[:19] AS TIMESTAMP), NULL)
            FOR t IN [start_date, start_date_local]
        ] AS times,
        [
            if(abs(p[1]) <= 90 AND abs(p[2]) <= 180 AND (p[1] != 0 OR p[2] != 0), p, NULL)
            FOR p IN [
                try_cast(if(regexp_full_match(t, pair_form), t, NULL) AS DOUBLE[]) FOR t IN [start_latlng, end_latlng]
            ]
        ] AS positions
    FROM activity_detail_bronze AS stored
    LEFT JOIN (FROM valid_json WHERE origin = 'object') AS athlete ON stored.athlete = athlete.text
    LEFT JOIN (FROM valid_json WHERE origin = 'object') AS gear ON stored.gear = gear.text
    JOIN forms ON true
)
SELECT
    stored, stored.upload_ts, stored.name, stored.type, stored.sport_type, stored.location_country, stored.gear_id,
    stored.commute, stored.private, stored.flagged,
    if(json_type(athlete, '$.id') IN ('BIGINT', 'UBIGINT'), try_cast(athlete ->> '$.id' AS BIGINT), NULL) AS athlete_id,
    if(json_type(gear, '$.name') = 'VARCHAR', gear ->> '$.name', NULL) AS gear_name,
    wholes[1] AS activity_id, wholes[2] AS moving_time, wholes[3] AS elapsed_time, wholes[4] AS kudos_count,
    numbers[1] AS distance, numbers[2] AS total_elevation_gain, numbers[3] AS average_speed, numbers[4] AS calories,
    numbers[5] AS utc_offset,
    timezone('UTC', times[1]) AS start_date, times[2] AS start_date_local, times[2]::DATE AS local_date,
    positions[1] AS start, positions[2] AS finish
FROM converted
