-- Two texts are within one edit if their common start and common end leave at most one character over.
WITH texts AS (
    SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT email, id AS user_id, NULL AS failures FROM users
        UNION ALL
        SELECT attempted_email, NULL, count(*) FROM login_logs
        WHERE NOT success AND attempted_email NOT IN (SELECT email FROM users) GROUP BY 1
    )
), gaps AS (
    SELECT *, left(folded, place) AS head, substr(folded, place + width + 1) AS tail
    FROM (SELECT *, unnest([0, 1]) AS width FROM (SELECT *, unnest(range(length(folded) + 1)) AS place FROM texts))
)
SELECT DISTINCT t.email AS attempted_email, u.user_id, u.email, (t.folded <> u.folded)::INT AS distance, t.failures
FROM gaps t JOIN gaps u USING (head, tail) WHERE t.user_id IS NULL AND u.user_id IS NOT NULL
