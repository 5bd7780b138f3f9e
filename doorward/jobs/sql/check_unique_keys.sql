WITH keys(table_name, column_names, parts) AS (
    SELECT 'users', 'id', [id::VARCHAR] FROM users
    UNION ALL SELECT 'users', 'email', [email] FROM users
    UNION ALL SELECT 'access_roles', 'id', [id::VARCHAR] FROM access_roles
    UNION ALL SELECT 'access_roles', 'name', [name] FROM access_roles
    UNION ALL SELECT 'permissions', 'id', [id::VARCHAR] FROM permissions
    UNION ALL SELECT 'permissions', 'name', [name] FROM permissions
    UNION ALL SELECT 'permissions', 'resource,action', [resource, action] FROM permissions
    UNION ALL SELECT 'user_roles', 'user_id,role_id', [user_id::VARCHAR, role_id::VARCHAR] FROM user_roles
    UNION ALL
    SELECT 'role_permissions', 'role_id,permission_id', [role_id::VARCHAR, permission_id::VARCHAR]
    FROM role_permissions
    UNION ALL SELECT 'sessions', 'id', [id::VARCHAR] FROM sessions
    UNION ALL SELECT 'sessions', 'token', [token] FROM sessions
    UNION ALL SELECT 'login_logs', 'id', [id::VARCHAR] FROM login_logs
    UNION ALL SELECT 'account_imports', 'email', [email] FROM account_imports
)
SELECT table_name, 'unique:' || column_names AS rule, array_to_string(parts, ':') AS row_key, count(*) AS copies
FROM keys WHERE list_count(parts) = len(parts)
GROUP BY table_name, column_names, parts HAVING count(*) > 1
