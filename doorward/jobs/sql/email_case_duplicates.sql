SELECT id AS user_id, email, folded_email, count(*) OVER (PARTITION BY folded_email) AS group_size, last_login,
    first_value(id) OVER (PARTITION BY folded_email ORDER BY last_login DESC NULLS LAST, id) AS keep_id
FROM (
    SELECT id, email, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_email,
        (SELECT max(ts) FROM logins WHERE user_id = u.id) AS last_login
    FROM users u
)
QUALIFY group_size > 1
