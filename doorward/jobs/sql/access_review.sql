WITH facts AS (
    SELECT u.*,
        (SELECT count(*) FROM holds WHERE user_id = u.id) AS permission_count,
        EXISTS (
            SELECT 1 FROM holds WHERE user_id = u.id AND resource = 'users' AND action IN ('write', 'delete')
        ) AS privileged,
        (SELECT max(ts) FROM logins WHERE user_id = u.id AND ts <= TIMESTAMP '2024-01-30 12:00:00') AS last_login,
        (
            SELECT count(*) FROM sessions s
            WHERE user_id = u.id AND s.active AND expires_at > TIMESTAMP '2024-01-30 12:00:00'
        ) AS live_sessions,
        (
            SELECT count(*) FROM login_logs
            WHERE user_id = u.id AND NOT success AND ts >= TIMESTAMP '2024-01-23 00:00:00'
        ) AS recent_failures
    FROM users u
)
SELECT id AS user_id, email, active, permission_count, privileged, last_login,
    active IS TRUE
        AND (last_login >= TIMESTAMP '2023-12-31 12:00:00') IS NOT TRUE
        AND (created_at >= TIMESTAMP '2023-12-31 12:00:00') IS NOT TRUE AS dormant,
    live_sessions, recent_failures
FROM facts
