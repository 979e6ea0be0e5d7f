SELECT
    run_id,
    sync_runs.account_id,
    started_at,
    lag(run_id) OVER runs AS previous_run_id,
    lag(started_at) OVER runs AS previous_started_at,
    list_unique(ids)::BIGINT AS ids_listed
FROM sync_runs JOIN judged_pages USING (run_id)
WHERE is_answer AND page = 1 AND list_unique(ids) > 0
WINDOW runs AS (PARTITION BY sync_runs.account_id ORDER BY started_at, run_id)
QUALIFY len(ids) >= per_page AND NOT list_has_any(ids, lag(ids) OVER runs)
