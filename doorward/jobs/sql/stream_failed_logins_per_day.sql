SELECT ts::DATE AS day, count(*) AS failed_attempts FROM login_logs WHERE NOT success AND ts IS NOT NULL GROUP BY 1
