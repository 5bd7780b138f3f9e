SELECT token, count(DISTINCT request_id) AS calls,
    token IN (SELECT token FROM usable_sessions WHERE expires_at > TIMESTAMP '2024-01-30 12:00:00') AS valid
FROM api_calls WHERE token IS NOT NULL GROUP BY token
