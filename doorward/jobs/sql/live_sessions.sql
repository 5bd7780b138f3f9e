SELECT s.id AS session_id, s.user_id, u.email, s.expires_at,
    CASE WHEN u.id IS NULL THEN 'orphan' WHEN u.active THEN 'usable' ELSE 'revivable' END AS state
FROM sessions s LEFT JOIN users u ON u.id = s.user_id
WHERE s.active AND s.expires_at > TIMESTAMP '2024-01-30 12:00:00'
