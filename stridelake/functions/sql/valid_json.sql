-- The texts of each origin that are exactly one strict JSON value.
-- DuckDB alone also takes NaN, trailing commas and repeated keys.
WITH texts(origin, text) AS (
    SELECT 'sign_in', token_body FROM sync_runs
    UNION ALL SELECT 'list', body FROM list_responses
    UNION ALL SELECT 'detail', body FROM detail_responses
    UNION ALL SELECT 'object', unnest([athlete, gear]) FROM activity_detail_bronze
    UNION ALL SELECT 'array', unnest([segment_efforts, splits_metric, splits_standard, laps])
    FROM activity_detail_bronze
), lenient AS (
    SELECT DISTINCT origin, text, if(json_valid(text), text, NULL) AS json_text FROM texts
)
SELECT origin, text, json_type(json_text) AS kind
FROM lenient
WHERE list_bool_and([len(names) = list_unique(names) FOR names IN json_keys('[' || json_text || ']', '$.**')])
  AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
