SELECT coalesce(strftime(ts, '%Y-%m-%d'), 'undated') AS day, count(*) AS row_count,
    count(*) FILTER (NOT success) AS failures, count(*) FILTER (user_id IS NULL) AS anonymous,
    min(id) AS first_id, max(id) AS last_id
FROM login_logs GROUP BY 1
