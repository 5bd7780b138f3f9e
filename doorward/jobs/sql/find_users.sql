SELECT id AS user_id, email, last_name, first_name, active, created_at
FROM users WHERE email IN (SELECT email FROM login_attempts)
