WITH RECURSIVE edges AS (
    SELECT * FROM (SELECT DISTINCT user_id, ip_address FROM logins WHERE user_id IS NOT NULL AND ip_address IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY ip_address) BETWEEN 2 AND 20
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM edges a JOIN edges b USING (ip_address)
), reached(origin, user_id) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING min(other) = user_id
    UNION
    SELECT origin, other FROM reached JOIN links USING (user_id) WHERE other > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
