WITH sprayed AS (
    SELECT password, count(DISTINCT email) AS reach,
        (row_number() OVER (ORDER BY reach DESC, password))::INT AS password_rank
    FROM login_attempts WHERE email <> '' AND password <> ''
    GROUP BY password HAVING reach >= 3 QUALIFY password_rank <= 20
)
SELECT id AS user_id, email, active, password_rank, reach
FROM (SELECT *, split_part(password_hash, '$', 2) AS salt FROM users)
JOIN sprayed ON password_hash = 'sha256$' || salt || '$' || sha256(salt || password)
