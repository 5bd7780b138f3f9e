SELECT request_id, outcome, status, CASE WHEN outcome = 'logged_out' THEN session_id END AS session_id,
    u.id AS user_id, u.email
FROM logout_outcomes JOIN statuses USING (outcome)
LEFT JOIN users u ON u.id = CASE WHEN outcome = 'logged_out' THEN caller_id END
