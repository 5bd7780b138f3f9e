WITH accounts AS (
    SELECT 'users' AS table_name, id, email, password_hash, last_name, first_name FROM users
    UNION ALL SELECT 'account_imports', line_id, email, password_hash, last_name, first_name FROM account_imports
), cells(table_name, id, column_name, content, most) AS (
    SELECT table_name, id, 'email', email, 255 FROM accounts
    UNION ALL SELECT table_name, id, 'password_hash', password_hash, 255 FROM accounts
    UNION ALL SELECT table_name, id, 'last_name', last_name, 100 FROM accounts
    UNION ALL SELECT table_name, id, 'first_name', first_name, 100 FROM accounts
    UNION ALL SELECT 'access_roles', id, 'name', name, 255 FROM access_roles
    UNION ALL SELECT 'permissions', id, 'name', name, 255 FROM permissions
    UNION ALL SELECT 'permissions', id, 'resource', resource, 100 FROM permissions
    UNION ALL SELECT 'permissions', id, 'action', action, 50 FROM permissions
    UNION ALL SELECT 'sessions', id, 'token', token, 255 FROM sessions
    UNION ALL SELECT 'login_logs', id, 'attempted_email', attempted_email, 255 FROM login_logs
    UNION ALL SELECT 'login_logs', id, 'ip_address', ip_address, 45 FROM login_logs
)
SELECT table_name, 'length:' || column_name AS rule, concat(id) AS row_key, length(rtrim(content, ' ')) AS chars
FROM cells WHERE chars > most
