WITH uses AS (
    SELECT s.user_id, resource, action, max(ts) AS used_at
    FROM access_requests JOIN sessions s USING (token) WHERE s.active AND s.expires_at > ts GROUP BY ALL
)
SELECT user_id, count(*) AS held, count(used_at) AS used,
    coalesce(list(name ORDER BY name) FILTER (used_at IS NULL), []) AS unused, max(used_at) AS last_used
FROM holds LEFT JOIN uses USING (user_id, resource, action)
WHERE user_id IN (SELECT id FROM users WHERE active) GROUP BY user_id
