-- Each effort, with the athlete, the load time and the privacy of its activity.
SELECT o.*, id AS effort_id, athlete_id, upload_ts, private IS NOT TRUE AND flagged IS NOT TRUE AS is_public
FROM nested_objects AS o JOIN activities USING (activity_id)
WHERE source = 'efforts' AND id IS NOT NULL AND segment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_id, id ORDER BY pos) = 1
