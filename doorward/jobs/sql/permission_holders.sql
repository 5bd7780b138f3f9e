SELECT p.name AS permission, p.resource, p.action,
    coalesce((
        SELECT list_sort(list(DISTINCT r.name)) FROM grants g JOIN access_roles r ON r.id = g.role_id
        WHERE g.permission_id = p.id
    ), []) AS roles,
    count(u.id) AS holders,
    count(*) FILTER (u.active) AS active_holders,
    count(*) FILTER (u.active AND u.id IN (
        SELECT s.user_id FROM sessions s WHERE s.active AND s.expires_at > TIMESTAMP '2024-01-30 12:00:00'
    )) AS online_holders
FROM permissions p LEFT JOIN holds h ON h.permission_id = p.id LEFT JOIN users u ON u.id = h.user_id
GROUP BY p.id, p.name, p.resource, p.action
