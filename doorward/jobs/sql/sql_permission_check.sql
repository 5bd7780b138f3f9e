SELECT *, EXISTS (
    SELECT 1 FROM holds h JOIN users u ON u.id = h.user_id
    WHERE u.active AND h.user_id = c.user_id AND h.resource = c.resource AND h.action = c.action
) AS allowed
FROM (
    SELECT DISTINCT user_id, resource, action FROM access_requests JOIN sessions USING (token)
    WHERE resource IS NOT NULL AND action IS NOT NULL
) c
