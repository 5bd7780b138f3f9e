SELECT line_id, outcome, CASE WHEN outcome IN ('updated', 'stale') THEN stored_id END AS user_id,
    (
        SELECT count(DISTINCT r.name) FROM access_roles r
        WHERE outcome IN ('inserted', 'updated') AND list_contains(role_names, r.name)
            AND NOT EXISTS (SELECT 1 FROM user_roles ur WHERE ur.user_id = stored_id AND ur.role_id = r.id)
    ) AS roles_added
FROM import_outcomes
