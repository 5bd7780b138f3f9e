SELECT *, EXISTS (
    SELECT 1 FROM holds h JOIN users u ON u.id = h.user_id
    WHERE u.active AND h.user_id = t.user_id AND h.resource = t.resource AND h.action = t.action
) AS allowed
FROM (
    SELECT DISTINCT s.user_id, 'users' AS resource, c.needs AS action
    FROM calls c JOIN sessions s USING (token) WHERE c.needs IS NOT NULL
) t
