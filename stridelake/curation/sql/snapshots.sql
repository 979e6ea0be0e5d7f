-- Each activity's rows, one per load time.
SELECT DISTINCT ON (activity_id, upload_ts) * FROM typed_rows WHERE activity_id IS NOT NULL
