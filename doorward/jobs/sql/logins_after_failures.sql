WITH attempts AS (
    SELECT *, first_value(CASE WHEN success THEN id END IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY ts, id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS next_login
    FROM login_logs
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND (NOT success OR message = 'Connexion réussie')
)
SELECT l.id AS log_id, l.user_id, l.ts, l.ip_address, count(*) AS failures, min(f.ts) AS first_failure_at,
    count(*) FILTER (f.ip_address = l.ip_address) AS same_address
FROM logins l JOIN attempts f ON f.next_login = l.id AND NOT f.success
GROUP BY ALL HAVING count(*) >= 5
