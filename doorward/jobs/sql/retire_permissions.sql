WITH per_role AS (
    SELECT r.id, r.name AS role,
        coalesce(list_sort(list(DISTINCT g.name) FILTER (g.action = 'export')), []) AS permissions_removed,
        count(*) FILTER (g.action <> 'export') AS grants_left
    FROM access_roles r LEFT JOIN grants g ON g.role_id = r.id GROUP BY r.id, r.name
)
SELECT role, permissions_removed, grants_left,
    (
        SELECT count(DISTINCT u.id) FROM user_roles ur JOIN users u ON u.id = ur.user_id
        WHERE ur.role_id = p.id AND len(permissions_removed) > 0
    ) AS users_affected
FROM per_role p
