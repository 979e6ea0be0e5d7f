WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, activity_id) AS attempts FROM judged_details QUALIFY is_answer
)
SELECT run_id, page, pos, activity_id, coalesce(attempts, 0) AS attempts, answers.response_id, status, body
FROM listings LEFT JOIN answers USING (run_id, activity_id)
WHERE listings.is_answer
