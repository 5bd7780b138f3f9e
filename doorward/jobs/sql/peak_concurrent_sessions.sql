WITH starts AS (
    SELECT a.user_id, a.created_at, count(*) AS open
    FROM sessions a
    JOIN sessions b ON b.user_id = a.user_id AND b.created_at <= a.created_at AND a.created_at < b.expires_at
    WHERE a.expires_at > a.created_at
    GROUP BY a.id, a.user_id, a.created_at
)
SELECT user_id, count(*) AS session_count, max(open) AS peak,
    first(created_at ORDER BY open DESC, created_at) AS peak_at
FROM starts GROUP BY user_id
