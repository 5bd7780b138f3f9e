SELECT request_id, outcome, status, caller_id AS user_id,
    CASE WHEN outcome = 'ok' THEN coalesce((
        SELECT list(l.id ORDER BY l.ts DESC NULLS FIRST, l.id DESC)[:50] FROM login_logs l WHERE l.user_id = caller_id
    ), []) END AS log_ids
FROM calls JOIN statuses ON outcome = coalesce(refusal, 'ok')
WHERE endpoint = 'logs'
