WITH uses AS (
    SELECT s.user_id, resource, max(ts) FILTER (action = 'write') AS last_made,
        max(ts) FILTER (action = 'approve') AS last_checked
    FROM access_requests JOIN sessions s USING (token) WHERE s.active AND s.expires_at > ts GROUP BY ALL
), conflicts AS (
    SELECT user_id, resource FROM holds WHERE action = 'write'
    INTERSECT
    SELECT user_id, resource FROM holds WHERE action = 'approve'
)
SELECT user_id, resource, last_made, last_checked, last_made IS NOT NULL AND last_checked IS NOT NULL AS exercised
FROM conflicts LEFT JOIN uses USING (user_id, resource) WHERE user_id IN (SELECT id FROM users WHERE active)
