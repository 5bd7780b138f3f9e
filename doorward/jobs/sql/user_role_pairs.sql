SELECT u.id AS user_id, u.email, r.name AS role, ur.assigned_at
FROM users u LEFT JOIN (user_roles ur JOIN access_roles r ON r.id = ur.role_id) ON ur.user_id = u.id
