-- Each list response once. body_ids ignores the status; ids is null unless the response is sound.
SELECT
    responses.*,
    if(kind = 'ARRAY', json_extract(text, '$[*]'), NULL) AS elements,
    [
        if(json_type(e, '$.id') IN ('BIGINT', 'UBIGINT'), try_cast(e ->> '$.id' AS BIGINT), NULL) FOR e IN elements
    ] AS body_ids,
    if(status BETWEEN 200 AND 299, body_ids, NULL) AS ids,
    response_id = max(response_id) OVER (PARTITION BY run_id, page) AS is_answer
FROM (SELECT DISTINCT * FROM list_responses) AS responses
LEFT JOIN (FROM valid_json WHERE origin = 'list') ON body = text
