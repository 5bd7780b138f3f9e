WITH cells AS (
    SELECT 'users' AS table_name, concat(id) AS row_key,
        MAP {'id': id IS NULL, 'email': email IS NULL, 'password_hash': password_hash IS NULL} AS nulls
    FROM users
    UNION ALL SELECT 'access_roles', concat(id), MAP {'id': id IS NULL, 'name': name IS NULL} FROM access_roles
    UNION ALL
    SELECT 'permissions', concat(id),
        MAP {'id': id IS NULL, 'name': name IS NULL, 'resource': resource IS NULL, 'action': action IS NULL}
    FROM permissions
    UNION ALL
    SELECT 'user_roles', concat(user_id, ':', role_id), MAP {'user_id': user_id IS NULL, 'role_id': role_id IS NULL}
    FROM user_roles
    UNION ALL
    SELECT 'role_permissions', concat(role_id, ':', permission_id),
        MAP {'role_id': role_id IS NULL, 'permission_id': permission_id IS NULL}
    FROM role_permissions
    UNION ALL
    SELECT 'sessions', concat(id),
        MAP {'id': id IS NULL, 'user_id': user_id IS NULL, 'token': token IS NULL, 'expires_at': expires_at IS NULL}
    FROM sessions
    UNION ALL
    SELECT 'login_logs', concat(id),
        MAP {'id': id IS NULL, 'attempted_email': attempted_email IS NULL, 'success': success IS NULL}
    FROM login_logs
    UNION ALL
    SELECT 'account_imports', concat(line_id), MAP {'email': email IS NULL, 'password_hash': password_hash IS NULL}
    FROM account_imports
)
SELECT table_name, 'not_null:' || cell.key AS rule, row_key
FROM (SELECT table_name, row_key, unnest(map_entries(nulls)) AS cell FROM cells) WHERE cell.value
