SELECT id AS log_id, user_id, attempted_email, ts, ip_address, user_agent, message
FROM login_logs WHERE NOT success AND ts >= TIMESTAMP '2024-01-23 00:00:00'
