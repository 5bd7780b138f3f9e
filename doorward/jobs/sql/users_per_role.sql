SELECT r.name AS role, count(DISTINCT ur.user_id) AS user_count,
    (row_number() OVER (ORDER BY user_count DESC, r.name))::INT AS position
FROM access_roles r LEFT JOIN user_roles ur ON ur.role_id = r.id
GROUP BY r.id, r.name
