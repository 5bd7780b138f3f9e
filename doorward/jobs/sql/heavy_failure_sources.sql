WITH failures AS (SELECT *, count(*) OVER () AS total_failures FROM login_logs WHERE NOT success)
SELECT kind, value, count(*) AS estimate, total_failures
FROM (
    SELECT 'email' AS kind, attempted_email AS value, total_failures FROM failures
    UNION ALL SELECT 'address', ip_address, total_failures FROM failures WHERE ip_address IS NOT NULL
)
GROUP BY kind, value, total_failures HAVING count(*) * 500 >= total_failures
