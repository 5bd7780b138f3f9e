WITH all_roles AS (
    SELECT id, name FROM access_roles
    UNION ALL
    SELECT NULL, name FROM (VALUES ('admin'), ('moderator'), ('user')) standard(name)
    WHERE name NOT IN (SELECT name FROM access_roles)
), all_permissions AS (
    SELECT id, name, resource, action FROM permissions
    UNION ALL
    SELECT NULL, s.action || '_' || s.resource, s.resource, s.action
    FROM (
        SELECT resource, unnest(['read', 'write', 'delete']) AS action FROM (VALUES ('users'), ('posts')) r(resource)
    ) s
    WHERE NOT EXISTS (
        SELECT 1 FROM permissions p
        WHERE p.name = s.action || '_' || s.resource OR (p.resource = s.resource AND p.action = s.action)
    )
), judged AS (
    SELECT r.name AS role, p.name AS permission, p.resource, p.action,
        NOT EXISTS (SELECT 1 FROM role_permissions WHERE role_id = r.id AND permission_id = p.id) AS is_new
    FROM all_roles r, all_permissions p
)
SELECT * FROM judged
WHERE NOT is_new
    OR role = 'admin'
    OR (role = 'moderator' AND permission IN ('read_users', 'read_posts', 'write_posts', 'delete_posts'))
    OR (role = 'user' AND permission IN ('read_posts', 'write_posts'))
