SELECT id AS log_id, CASE WHEN d.target_id IS NULL THEN l.user_id END AS user_id, attempted_email, ts, success,
    message, d.target_id IS NOT NULL AS detached
FROM login_logs l LEFT JOIN delete_outcomes d ON d.target_id = l.user_id AND d.outcome = 'deleted'
