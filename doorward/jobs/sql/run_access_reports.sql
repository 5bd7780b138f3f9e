SELECT 'user_profiles' AS report, count(*) AS row_count FROM users
UNION ALL SELECT 'effective_permissions', count(*) FROM holds
UNION ALL SELECT 'users_per_role', count(*) FROM access_roles
UNION ALL SELECT 'users_with_all_roles', count(*) FROM profiles WHERE list_has_all(roles, ['admin', 'moderator'])
UNION ALL
SELECT 'failed_logins_per_day', count(DISTINCT ts::DATE)
FROM login_logs WHERE NOT success AND ts >= TIMESTAMP '2024-01-23 00:00:00'
