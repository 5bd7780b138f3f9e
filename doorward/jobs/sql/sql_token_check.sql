SELECT token, token IN (SELECT token FROM usable_sessions WHERE expires_at > TIMESTAMP '2024-01-30 12:00:00') AS valid
FROM (SELECT token FROM sessions UNION SELECT token FROM access_requests) WHERE token IS NOT NULL
