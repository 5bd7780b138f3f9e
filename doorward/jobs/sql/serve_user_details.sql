SELECT request_id, outcome, status, p.* EXCLUDE (permission_names)
FROM calls
LEFT JOIN profiles p ON p.user_id = CASE WHEN refusal IS NULL THEN target_id END
JOIN statuses ON outcome = coalesce(
    refusal, CASE WHEN target_id IS NULL THEN 'invalid' WHEN p.user_id IS NULL THEN 'not_found' ELSE 'ok' END
)
WHERE endpoint = 'get_user'
