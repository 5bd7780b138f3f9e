WITH links AS (
    SELECT user_id, role_id, r.name AS role FROM user_roles JOIN access_roles r ON r.id = role_id
    WHERE user_id IN (SELECT id FROM users)
), routes AS (
    SELECT user_id, role_id, role, permission_id FROM links LEFT JOIN grants USING (role_id)
)
SELECT own.user_id, own.role, count(DISTINCT own.permission_id) AS permission_count,
    coalesce(list_sort(list(DISTINCT other.role) FILTER (other.role IS NOT NULL)), []) AS covered_by
FROM routes own
LEFT JOIN routes other
    ON other.user_id = own.user_id AND other.permission_id = own.permission_id AND other.role_id <> own.role_id
GROUP BY own.user_id, own.role_id, own.role
HAVING count(DISTINCT other.permission_id) = count(DISTINCT own.permission_id)
