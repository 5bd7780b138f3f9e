SELECT request_id, outcome, status, p.user_id, p.email, p.last_name, p.first_name, p.active, p.created_at, p.roles
FROM calls JOIN statuses ON outcome = coalesce(refusal, 'ok')
LEFT JOIN profiles p ON p.user_id = caller_id
WHERE endpoint = 'profile'
