WITH words AS (
    SELECT activity_id,
           unnest(regexp_extract_all(lower(nfc_normalize(concat_ws(' ', name, stored.description))),
                                     '[\pL\pM\pN]+')) AS word
    FROM activities
),
postings AS (
    SELECT activity_id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS holders,
           sum(count(*)) OVER (PARTITION BY activity_id) AS length
    FROM words
    GROUP BY activity_id, word
),
totals AS (SELECT count(DISTINCT activity_id) AS n, count(*) / count(DISTINCT activity_id) AS mean_length FROM words),
searches AS (
    SELECT search_text, list_distinct(regexp_extract_all(lower(search_text), '[\pL\pM\pN]+')) AS asked
    FROM unnest(['#Hills', 'café', 'new shoes', 'morning run', 'ПРОБЕЖКА', '朝練']) AS given(search_text)
),
scores AS (
    SELECT search_text, activity_id,
           sum(ln(1 + (n - holders + 0.5) / (holders + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM searches JOIN postings ON list_contains(asked, word), totals
    GROUP BY search_text, asked, activity_id
    HAVING count(*) = len(asked)
)
SELECT search_text, activity_id, athlete_id, name, score FROM scores JOIN activities USING (activity_id)
