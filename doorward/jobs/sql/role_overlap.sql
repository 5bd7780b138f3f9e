WITH described AS (
    SELECT name,
        coalesce((SELECT list(user_id) FROM user_roles WHERE role_id = r.id), []) AS members,
        coalesce((SELECT list(permission_id) FROM grants WHERE role_id = r.id), []) AS granted
    FROM access_roles r
)
SELECT a.name AS role_a, b.name AS role_b,
    len(list_intersect(a.members, b.members)) AS shared_users,
    len(list_intersect(a.granted, b.granted)) AS shared_permissions,
    coalesce(shared_users / nullif(len(list_distinct(a.members || b.members)), 0), 0) AS user_jaccard,
    CASE
        WHEN shared_permissions = 0 THEN 'disjoint'
        WHEN list_sort(a.granted) = list_sort(b.granted) THEN 'equal'
        WHEN list_has_all(b.granted, a.granted) THEN 'a_within_b'
        WHEN list_has_all(a.granted, b.granted) THEN 'b_within_a'
        ELSE 'overlap'
    END AS relation
FROM described a JOIN described b ON a.name < b.name
WHERE shared_users > 0 OR shared_permissions > 0
