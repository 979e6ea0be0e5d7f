WITH shown AS (
    SELECT DISTINCT run_id, activity_id, true AS is_listed FROM listings WHERE is_answer
), asked AS (
    SELECT run_id, activity_id, bool_or(sound AND is_answer) AS sound, count(*) AS attempts
    FROM judged_details
    GROUP BY run_id, activity_id
)
SELECT
    run_id,
    account_id,
    signed_in,
    count(is_listed) AS listed,
    count(is_listed) FILTER (sound) AS accepted,
    count(is_listed) FILTER (NOT sound) AS rejected,
    count(is_listed) FILTER (sound IS NULL) AS unanswered,
    count(sound) FILTER (is_listed IS NULL) AS unlisted,
    coalesce(sum(attempts - 1), 0)::BIGINT AS retries
FROM judged_runs LEFT JOIN (FROM shown FULL JOIN asked USING (run_id, activity_id)) USING (run_id)
GROUP BY run_id, account_id, signed_in
