WITH shown AS (
    SELECT *, element ->> '$.start_date' AS text FROM listings
), spans AS (
    SELECT response_id, athlete_id, fetched_at, list(activity_id) AS ids, min(start) AS oldest, max(start) AS newest
    FROM (
        SELECT
            *,
            if(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'), try_cast(text AS TIMESTAMPTZ), NULL) AS start
        FROM shown JOIN accounts USING (account_id)
    )
    GROUP BY response_id, athlete_id, fetched_at
)
SELECT
    activity_id,
    athlete_id,
    max(fetched_at) AS checked_at,
    count(*) AS covering_pages,
    count(*) FILTER (NOT list_contains(ids, activity_id)) AS missing_pages
FROM activities JOIN spans USING (athlete_id)
WHERE oldest < start_date AND start_date < newest AND upload_ts < fetched_at
GROUP BY activity_id, athlete_id
HAVING NOT last(list_contains(ids, activity_id) ORDER BY fetched_at, response_id)
