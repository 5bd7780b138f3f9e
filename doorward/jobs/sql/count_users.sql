SELECT count(*) AS total, count(*) FILTER (active) AS active_users, total - active_users AS inactive_users FROM users
