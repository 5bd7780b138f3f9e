SELECT id AS user_id, email, last_name, first_name, active, updated_at, NULL::BIGINT AS last_request_id
FROM users ANTI JOIN last_updates ON target_id = id
UNION ALL
SELECT id, email, l.last_name, l.first_name, l.active, l.ts, l.request_id
FROM users JOIN last_updates l ON target_id = id
