SELECT 'users' AS table_name, count(*) AS row_count,
    8 * count(*) - count(id) - count(email) - count(password_hash) - count(last_name) - count(first_name)
        - count(active) - count(created_at) - count(updated_at) AS null_cells,
    max(id) AS last_id, greatest(max(created_at), max(updated_at)) AS newest
FROM users
UNION ALL
SELECT 'access_roles', count(*), 4 * count(*) - count(id) - count(name) - count(description) - count(created_at),
    max(id), max(created_at)
FROM access_roles
UNION ALL
SELECT 'permissions', count(*),
    5 * count(*) - count(id) - count(name) - count(resource) - count(action) - count(description), max(id), NULL
FROM permissions
UNION ALL
SELECT 'user_roles', count(*), 3 * count(*) - count(user_id) - count(role_id) - count(assigned_at),
    NULL, max(assigned_at)
FROM user_roles
UNION ALL
SELECT 'role_permissions', count(*), 2 * count(*) - count(role_id) - count(permission_id), NULL, NULL
FROM role_permissions
UNION ALL
SELECT 'sessions', count(*),
    6 * count(*) - count(id) - count(user_id) - count(token) - count(created_at) - count(expires_at) - count(active),
    max(id), greatest(max(created_at), max(expires_at))
FROM sessions
UNION ALL
SELECT 'login_logs', count(*),
    8 * count(*) - count(id) - count(user_id) - count(attempted_email) - count(ts) - count(ip_address)
        - count(user_agent) - count(success) - count(message),
    max(id), max(ts)
FROM login_logs
