-- Each activity's latest row.
SELECT * FROM snapshots QUALIFY upload_ts = max(upload_ts) OVER (PARTITION BY activity_id)
