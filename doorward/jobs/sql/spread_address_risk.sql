WITH RECURSIVE bases AS (
    SELECT ip_address, avg((NOT success)::INT) AS base FROM login_logs
    WHERE NOT success OR message = 'Connexion réussie' GROUP BY 1
), edges AS (
    SELECT DISTINCT user_id, ip_address, base FROM logins JOIN bases USING (ip_address) WHERE user_id IS NOT NULL
), scores(iteration, user_id, addresses, risk) AS (
    SELECT 1, user_id, count(*), avg(base) FROM edges GROUP BY user_id
    UNION ALL
    SELECT iteration + 1, user_id, count(*), avg(score)
    FROM (
        SELECT iteration, user_id, base / 2 + avg(risk) OVER (PARTITION BY ip_address) / 2 AS score
        FROM scores JOIN edges USING (user_id) WHERE iteration < 10
    )
    GROUP BY iteration, user_id
)
SELECT user_id, addresses, risk FROM scores WHERE iteration = 10
