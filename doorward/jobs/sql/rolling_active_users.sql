WITH visits AS (
    SELECT DISTINCT user_id, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM logins WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT d.day,
    count(DISTINCT user_id) FILTER (v.day = d.day) AS daily_users,
    count(DISTINCT user_id) FILTER (v.day > d.day - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
