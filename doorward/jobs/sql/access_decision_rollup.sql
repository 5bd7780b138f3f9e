SELECT CASE grouping(day, resource) WHEN 0 THEN 'resource' WHEN 1 THEN 'day' ELSE 'total' END AS level,
    day, resource,
    count(*) FILTER (outcome = 'allowed') AS allowed,
    count(*) FILTER (outcome = 'forbidden') AS forbidden,
    count(*) FILTER (user_id IS NULL) AS unauthenticated,
    count(DISTINCT user_id) FILTER (outcome = 'forbidden') AS denied_users
FROM (SELECT *, ts::DATE AS day FROM decisions) GROUP BY ROLLUP (day, resource)
