WITH last_times AS (
    SELECT
        account_id,
        revoked_at,
        (SELECT max(started_at) FROM judged_runs WHERE account_id = a.account_id) AS last_run_at,
        (SELECT max(started_at) FROM judged_runs WHERE account_id = a.account_id AND signed_in) AS last_sign_in_at,
        (SELECT max(fetched_at) FROM judged_details WHERE account_id = a.account_id AND sound) AS last_document_at
    FROM accounts AS a
)
SELECT
    account_id,
    last_run_at,
    last_sign_in_at,
    (
        SELECT count(*) FROM judged_runs
        WHERE account_id = a.account_id AND NOT signed_in AND (started_at <= last_sign_in_at) IS NOT TRUE
    ) AS failed_sign_ins,
    last_document_at,
    CASE
        WHEN revoked_at IS NOT NULL THEN 'revoked'
        WHEN last_document_at IS NULL THEN 'no_data'
        WHEN last_document_at + to_hours(14 * 24) < (SELECT max(started_at) FROM sync_runs) THEN 'stale'
        ELSE 'fresh'
    END AS state
FROM last_times AS a
