WITH links AS (
    SELECT user_id, role_id, role_id IN (SELECT id FROM access_roles WHERE starts_with(name, 'legacy_')) AS retired
    FROM user_roles WHERE user_id IN (SELECT id FROM users)
), lost AS (
    SELECT user_id, permission_id, name FROM holds
    EXCEPT
    SELECT user_id, permission_id, name FROM links JOIN grants USING (role_id) WHERE NOT retired
)
SELECT user_id, count(*) FILTER (retired) AS roles_removed, count(*) FILTER (NOT retired) AS roles_left,
    coalesce((SELECT list_sort(list(DISTINCT name)) FROM lost WHERE lost.user_id = links.user_id), [])
        AS permissions_lost
FROM links GROUP BY user_id HAVING bool_or(retired)
