SELECT ip_address, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS failures,
    count(*) FILTER (user_id IS NULL) AS unknown_users, max(ts) AS last_failure_at
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM login_logs WHERE NOT success AND ts IS NOT NULL AND ip_address IS NOT NULL
)
GROUP BY ip_address, window_start HAVING count(*) >= 10
