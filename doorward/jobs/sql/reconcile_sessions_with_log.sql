SELECT user_id, ts, coalesce(s.n, 0) AS session_count, coalesce(l.n, 0) AS login_count,
    CASE WHEN l.n IS NULL THEN 'no_login' WHEN s.n IS NULL THEN 'no_session' ELSE 'count_differs' END AS problem
FROM (SELECT user_id, created_at AS ts, count(*) AS n FROM sessions GROUP BY ALL) s
FULL JOIN (SELECT user_id, ts, count(*) AS n FROM logins GROUP BY ALL) l USING (user_id, ts)
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND s.n IS DISTINCT FROM l.n
