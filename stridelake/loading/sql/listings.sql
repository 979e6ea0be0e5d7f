-- Each element with a readable id on a sound page, at pos from 0.
SELECT response_id, run_id, account_id, page, fetched_at, is_answer, (place - 1)::INTEGER AS pos, activity_id, element
FROM (
    SELECT *, unnest(ids) AS activity_id, unnest(elements) AS element, generate_subscripts(ids, 1) AS place
    FROM judged_pages
)
WHERE activity_id IS NOT NULL
