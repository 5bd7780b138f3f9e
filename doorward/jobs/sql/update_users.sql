SELECT o.request_id, o.outcome, status, u.id AS user_id, u.email, a.last_name, a.first_name, a.active,
    a.ts AS updated_at
FROM update_outcomes o JOIN statuses USING (outcome)
LEFT JOIN update_outcomes a ON a.request_id = o.request_id AND a.outcome = 'updated'
LEFT JOIN users u ON u.id = a.target_id
