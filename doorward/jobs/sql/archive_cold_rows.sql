SELECT 'sessions' AS table_name, id AS row_id,
    CASE WHEN active AND expires_at > TIMESTAMP '2024-01-30 12:00:00' THEN 'kept' ELSE 'archived' END AS place,
    user_id, expires_at AS ts
FROM sessions
UNION ALL
SELECT 'login_logs', id,
    CASE WHEN NOT success AND ts >= TIMESTAMP '2024-01-23 00:00:00' THEN 'kept'
        WHEN user_id IS NOT NULL AND row_number() OVER newest_first <= 50 THEN 'kept' ELSE 'archived' END,
    user_id, ts
FROM login_logs WINDOW newest_first AS (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, id DESC)
