WITH owners AS (SELECT account_id, athlete_id AS owner FROM accounts)
SELECT
    athlete_id,
    count(*) AS account_count,
    max(revoked_at) AS last_revoked_at,
    (SELECT count(*) FROM typed_rows WHERE typed_rows.athlete_id = accounts.athlete_id) AS bronze_rows,
    (SELECT count(*) FROM sync_runs JOIN owners USING (account_id) WHERE owner = athlete_id) AS run_rows,
    (SELECT count(*) FROM list_responses JOIN owners USING (account_id) WHERE owner = athlete_id) AS list_rows,
    (SELECT count(*) FROM detail_responses JOIN owners USING (account_id) WHERE owner = athlete_id) AS detail_rows
FROM accounts
GROUP BY athlete_id
HAVING count(revoked_at) = count(*)
