SELECT source, request_id,
    (SELECT greatest(max(id), 0) FROM login_logs) + row_number() OVER (ORDER BY ts, request_id, source) AS log_id,
    user_id, attempted_email, ts, NULL::VARCHAR AS ip_address, NULL::VARCHAR AS user_agent, success, message
FROM (
    SELECT 'login' AS source, request_id, user_id, left(email, 255) AS attempted_email, ts,
        outcome = 'logged_in' AS success, message
    FROM login_outcomes WHERE message IS NOT NULL
    UNION ALL
    SELECT 'logout', request_id, u.id, u.email, ts, true, 'Déconnexion'
    FROM logout_outcomes JOIN users u ON u.id = caller_id WHERE outcome = 'logged_out'
)
