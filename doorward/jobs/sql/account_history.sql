WITH states AS (
    SELECT id AS user_id, last_name, first_name, active, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS request_id,
        NULL::BIGINT AS changed_by
    FROM users
    UNION ALL
    SELECT target_id, last_name, first_name, active, ts, request_id, caller_id
    FROM update_outcomes WHERE outcome = 'updated'
), versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST, request_id)
    QUALIFY valid_from IS NULL
        OR last_name IS DISTINCT FROM lag(last_name) OVER w
        OR first_name IS DISTINCT FROM lag(first_name) OVER w
        OR active IS DISTINCT FROM lag(active) OVER w
)
SELECT user_id, row_number() OVER v - 1 AS version, last_name, first_name, active, valid_from,
    lead(valid_from) OVER v AS valid_to, changed_by
FROM versions
WINDOW v AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST, request_id)
