WITH links(table_name, column_name, row_key, id, parent) AS (
    SELECT 'user_roles', 'user_id', concat(user_id, ':', role_id), user_id, 'users' FROM user_roles
    UNION ALL SELECT 'user_roles', 'role_id', concat(user_id, ':', role_id), role_id, 'access_roles' FROM user_roles
    UNION ALL
    SELECT 'role_permissions', 'role_id', concat(role_id, ':', permission_id), role_id, 'access_roles'
    FROM role_permissions
    UNION ALL
    SELECT 'role_permissions', 'permission_id', concat(role_id, ':', permission_id), permission_id, 'permissions'
    FROM role_permissions
    UNION ALL SELECT 'sessions', 'user_id', concat(id), user_id, 'users' FROM sessions
    UNION ALL SELECT 'login_logs', 'user_id', concat(id), user_id, 'users' FROM login_logs
), parents(parent, id) AS (
    SELECT 'users', id FROM users
    UNION ALL SELECT 'access_roles', id FROM access_roles
    UNION ALL SELECT 'permissions', id FROM permissions
)
SELECT table_name, 'reference:' || column_name AS rule, row_key, id AS missing_id
FROM links ANTI JOIN parents USING (parent, id) WHERE id IS NOT NULL
