SELECT request_id, outcome, user_id, (message IS NOT NULL)::BIGINT AS log_rows,
    (outcome = 'logged_in')::BIGINT AS session_rows, expires_at
FROM login_outcomes
