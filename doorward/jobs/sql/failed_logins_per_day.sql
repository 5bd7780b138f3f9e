SELECT ts::DATE AS day, count(*) AS failed_attempts
FROM login_logs WHERE NOT success AND ts >= TIMESTAMP '2024-01-23 00:00:00' GROUP BY 1
