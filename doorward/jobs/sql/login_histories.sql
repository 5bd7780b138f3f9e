SELECT id AS log_id, user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, id DESC))::INT AS position,
    attempted_email, ts, ip_address, user_agent, success, message
FROM login_logs WHERE user_id IS NOT NULL QUALIFY position <= 50
