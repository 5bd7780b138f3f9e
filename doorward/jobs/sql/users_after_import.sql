WITH taken AS (
    SELECT * REPLACE (
        left(password_hash, 255) AS password_hash, left(last_name, 100) AS last_name,
        left(first_name, 100) AS first_name
    )
    FROM import_outcomes WHERE outcome IN ('inserted', 'updated')
)
SELECT email, id AS user_id, password_hash, last_name, first_name, active, created_at, updated_at, 'kept' AS change
FROM users ANTI JOIN taken ON stored_id = id
UNION ALL
SELECT t.email, u.id, t.password_hash, t.last_name, t.first_name, t.active, u.created_at, t.updated_at, outcome
FROM taken t JOIN users u ON u.id = stored_id
UNION ALL
SELECT email, (SELECT id FROM last_user) + row_number() OVER (ORDER BY line_id), password_hash, last_name,
    first_name, active, TIMESTAMP '2024-01-30 12:00:00', updated_at, outcome
FROM taken WHERE outcome = 'inserted'
