SELECT user_id, email, last_name, first_name, active, created_at, roles FROM profiles
