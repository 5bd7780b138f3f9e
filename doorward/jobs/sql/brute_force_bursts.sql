WITH gaps AS (
    SELECT *,
        coalesce(ts > lag(ts) OVER (PARTITION BY attempted_email ORDER BY ts, id) + INTERVAL 5 MINUTE, true) AS opens
    FROM login_logs WHERE NOT success AND ts IS NOT NULL
)
SELECT attempted_email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures,
    count(DISTINCT ip_address) AS addresses
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY attempted_email ORDER BY ts, id) AS burst FROM gaps)
GROUP BY attempted_email, burst HAVING count(*) >= 5
