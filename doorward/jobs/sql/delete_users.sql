WITH affected AS (
    SELECT id AS user_id, email, last_name, first_name,
        (SELECT count(*) FROM user_roles x WHERE x.user_id = u.id) AS roles_removed,
        (SELECT count(*) FROM sessions x WHERE x.user_id = u.id) AS sessions_removed,
        (SELECT count(*) FROM login_logs x WHERE x.user_id = u.id) AS logs_detached
    FROM users u
)
SELECT request_id, outcome, status, a.*
FROM delete_outcomes JOIN statuses USING (outcome)
LEFT JOIN affected a ON a.user_id = CASE WHEN outcome = 'deleted' THEN target_id END
