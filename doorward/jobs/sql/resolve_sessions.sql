SELECT request_id, endpoint, CASE WHEN caller_id IS NULL THEN refusal ELSE 'ok' END AS outcome,
    CASE WHEN caller_id IS NULL THEN 401 ELSE 200 END AS status,
    expires_at, session_id, u.id AS user_id, u.email, u.last_name, u.first_name
FROM calls LEFT JOIN users u ON u.id = caller_id
