SELECT request_id, ts, readable, email, last_name, first_name, coalesce(password, '') <> '' AS has_password
FROM bodies
