WITH issued AS (
    SELECT s.*, (
        SELECT min(c.ts) FROM api_calls c
        WHERE c.endpoint = 'logout' AND c.token = s.token AND c.ts < s.expires_at
            AND (s.created_at IS NULL OR c.ts >= s.created_at)
    ) AS revoked
    FROM sessions s QUALIFY row_number() OVER (PARTITION BY token ORDER BY created_at NULLS FIRST, id) = 1
)
SELECT request_id,
    CASE
        WHEN s.id IS NULL THEN 'unknown'
        WHEN revoked <= ts THEN 'logged_out'
        WHEN expires_at <= ts THEN 'expired'
        ELSE 'live'
    END AS state,
    s.id AS session_id, CASE WHEN revoked <= ts THEN revoked END AS revoked_at
FROM (SELECT DISTINCT * FROM access_requests WHERE token <> '') r
LEFT JOIN issued s ON s.token = r.token AND coalesce(s.created_at, '-infinity') <= r.ts
