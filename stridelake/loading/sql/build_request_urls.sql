SELECT run_id, seq, account_id, kind, 'https://api.example.invalid/api/v3' || path AS url
FROM (
    SELECT
        run_id, 0 AS seq, account_id, 'list' AS kind,
        '/athlete/activities?page=1&per_page=' || per_page || '&order_by=start_date' AS path
    FROM sync_runs
    UNION ALL
    SELECT run_id, pos + 1, sync_runs.account_id, 'detail', '/activities/' || activity_id
    FROM sync_runs JOIN listings USING (run_id)
    WHERE is_answer AND page = 1 AND pos < per_page
)
