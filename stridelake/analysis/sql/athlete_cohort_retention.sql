WITH active AS (
    SELECT DISTINCT
        athlete_id,
        date_trunc('month', local_date)::DATE AS active_month,
        min(active_month) OVER (PARTITION BY athlete_id) AS cohort_month
    FROM activities
    WHERE athlete_id IS NOT NULL AND local_date IS NOT NULL
), grid AS (
    SELECT
        cohort_month,
        count(DISTINCT athlete_id) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, (SELECT max(active_month) FROM active)) + 1)) AS since
    FROM active
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    since::INTEGER AS months_since,
    cohort_size,
    count(*) FILTER (date_diff('month', cohort_month, active_month) = since) AS active_athletes,
    active_athletes / cohort_size AS retention
FROM grid JOIN active USING (cohort_month)
GROUP BY cohort_month, since, cohort_size
