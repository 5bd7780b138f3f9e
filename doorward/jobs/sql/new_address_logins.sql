SELECT id AS log_id, user_id, ts, ip_address, lag(ip_address) OVER w AS previous_address, lag(ts) OVER w AS previous_ts,
    user_agent IS NOT NULL AND row_number() OVER (PARTITION BY user_id, user_agent ORDER BY ts, id) = 1 AS new_agent
FROM logins WHERE user_id IS NOT NULL AND ts IS NOT NULL AND ip_address IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)
QUALIFY previous_ts IS NOT NULL AND row_number() OVER (PARTITION BY user_id, ip_address ORDER BY ts, id) = 1
