WITH screened AS (
    SELECT *,
        CASE
            WHEN NOT readable THEN 'bad_body'
            WHEN coalesce(email, '') = '' OR coalesce(password, '') = '' THEN 'missing_fields'
            WHEN email IN (SELECT email FROM users) THEN 'email_taken'
        END AS refusal,
        regexp_full_match(email, (SELECT pattern FROM email_rule)) AND length(email) <= 255
            AND length(rtrim(coalesce(last_name, ''), ' ')) <= 100
            AND length(rtrim(coalesce(first_name, ''), ' ')) <= 100 AS storable
    FROM bodies
), decided AS (
    SELECT *, coalesce(refusal, CASE
        WHEN bool_or(storable) OVER (
            PARTITION BY email, refusal ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'email_taken'
        WHEN storable THEN 'created'
        ELSE 'invalid'
    END) AS outcome
    FROM screened
), created AS (
    SELECT request_id, (SELECT id FROM last_user) + row_number() OVER (ORDER BY ts, request_id) AS user_id,
        email, left(last_name, 100) AS last_name, left(first_name, 100) AS first_name, ts AS created_at
    FROM decided WHERE outcome = 'created'
)
SELECT request_id, outcome, status, c.user_id, c.email, c.last_name, c.first_name, c.created_at
FROM decided JOIN statuses USING (outcome) LEFT JOIN created c USING (request_id)
