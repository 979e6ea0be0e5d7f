-- Each detail response once, with what is wrong with it.
SELECT
    responses.*,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
        WHEN text IS NULL THEN 'invalid_json'
        WHEN kind != 'OBJECT' THEN 'not_object'
        WHEN (text ->> '$.id') IS NULL THEN 'missing_id'
    END AS body_fault,
    if(status BETWEEN 200 AND 299, body_fault, 'http_error') AS reject_reason,
    reject_reason IS NULL AS sound,
    response_id = max(response_id) OVER (PARTITION BY run_id, activity_id) AS is_answer
FROM (SELECT DISTINCT * FROM detail_responses) AS responses
LEFT JOIN (FROM valid_json WHERE origin = 'detail') ON body = text
