WITH cohorts AS (
    SELECT id AS user_id, date_trunc('week', created_at)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM users WHERE created_at IS NOT NULL
)
SELECT cohort_week, ((ts::DATE - cohort_week) // 7)::INT AS week_number, cohort_size,
    count(DISTINCT user_id) AS retained, count(DISTINCT user_id) / cohort_size AS rate
FROM cohorts JOIN logins USING (user_id) WHERE ts::DATE >= cohort_week GROUP BY 1, 2, 3
