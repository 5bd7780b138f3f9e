SELECT request_id, outcome, status, CASE WHEN outcome = 'ok' THEN target_id END AS user_id,
    CASE WHEN outcome = 'ok' THEN coalesce(p.permission_names, []) END AS permission_names
FROM calls
JOIN statuses ON outcome = coalesce(refusal, CASE WHEN target_id IS NULL THEN 'invalid' ELSE 'ok' END)
LEFT JOIN profiles p ON p.user_id = target_id
WHERE endpoint = 'user_permissions'
