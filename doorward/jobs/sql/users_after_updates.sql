SELECT id AS user_id, email, last_name, first_name, active, created_at, updated_at, 0::BIGINT AS updates
FROM users ANTI JOIN last_updates ON target_id = id
UNION ALL
SELECT id, email, l.last_name, l.first_name, l.active, created_at, l.ts, l.updates
FROM users JOIN last_updates l ON target_id = id
