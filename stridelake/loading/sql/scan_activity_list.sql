WITH pages_read AS (
    SELECT response_id
    FROM judged_pages
    WHERE is_answer AND page >= 1 AND len(ids) > 0
    QUALIFY page = row_number() OVER (PARTITION BY run_id ORDER BY page)
)
SELECT run_id, judged_runs.account_id, page, pos, activity_id
FROM listings JOIN pages_read USING (response_id) JOIN judged_runs USING (run_id)
WHERE signed_in
