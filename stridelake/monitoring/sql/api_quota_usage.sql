WITH calls AS (
    SELECT account_id, started_at AS called_at, token_status AS status, 'sign_in' AS kind FROM sync_runs
    UNION ALL SELECT account_id, fetched_at, status, 'list' FROM (SELECT DISTINCT * FROM list_responses)
    UNION ALL SELECT account_id, fetched_at, status, 'detail' FROM (SELECT DISTINCT * FROM detail_responses)
), quarters AS (
    SELECT *, floor(epoch(called_at) / 900) AS quarter FROM calls LEFT JOIN accounts USING (account_id)
)
SELECT
    client_id,
    to_timestamp(quarter * 900) AS window_start,
    count(*) FILTER (kind = 'sign_in') AS sign_ins,
    count(*) FILTER (kind = 'list') AS list_calls,
    count(*) FILTER (kind = 'detail') AS detail_calls,
    count(*) FILTER (status = 429) AS throttled,
    count(DISTINCT account_id) AS active_accounts,
    sum(count(*)) OVER (PARTITION BY client_id, floor(quarter / 96) ORDER BY quarter)::BIGINT AS calls_today
FROM quarters
GROUP BY client_id, quarter
