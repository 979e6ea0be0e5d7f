WITH unsettled AS (
    SELECT *, bool_or(sound) OVER activity AS ever_fetched
    FROM judged_details
    WINDOW activity AS (PARTITION BY account_id, activity_id)
    QUALIFY NOT bool_or(sound OR status IS NOT DISTINCT FROM 404)
        OVER (activity ORDER BY fetched_at DESC, response_id DESC)
)
SELECT
    account_id,
    activity_id,
    count(*) AS failures,
    min(fetched_at) AS failing_since,
    max(fetched_at) AS last_tried,
    last(status ORDER BY fetched_at, response_id) AS last_status,
    ever_fetched
FROM unsettled
WHERE account_id NOT IN (SELECT account_id FROM accounts WHERE revoked_at IS NOT NULL)
GROUP BY account_id, activity_id, ever_fetched
