SELECT request_id, outcome, status, user_id, message, expires_at
FROM login_outcomes JOIN statuses USING (outcome)
