WITH asked AS (
    SELECT run_id, unnest(body_ids[:10]) AS activity_id FROM judged_pages WHERE is_answer AND page = 1
), fetched AS (
    SELECT
        run_id,
        count(activity_id) AS ids,
        count_if(response_id IS NOT NULL AND coalesce(body_fault, '') NOT IN ('empty_body', 'invalid_json')) AS bodies,
        count(body_fault) AS without_id
    FROM asked LEFT JOIN (FROM judged_details WHERE is_answer) USING (run_id, activity_id)
    GROUP BY run_id
)
SELECT
    run_id,
    account_id,
    CASE
        WHEN NOT has_token THEN 'sign_in_failed'
        WHEN ids IS DISTINCT FROM 10 THEN 'list_failed'
        WHEN bodies < 10 THEN 'fetch_failed'
        ELSE 'loaded'
    END AS outcome,
    if(outcome = 'loaded', 10, 0)::BIGINT AS rows_written,
    if(outcome = 'loaded', without_id, 0) AS rows_without_id
FROM judged_runs LEFT JOIN fetched USING (run_id)
