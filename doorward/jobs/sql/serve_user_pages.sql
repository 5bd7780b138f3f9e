WITH written AS (
    SELECT request_id, refusal,
        regexp_extract(coalesce(page_text, ''), '^[\s\v]*([+-]?\d+)', 1) AS page_digits,
        regexp_extract(coalesce(limit_text, ''), '^[\s\v]*([+-]?\d+)', 1) AS size_digits
    FROM calls WHERE endpoint = 'list_users'
), numbers AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(page_digits, '[+-]?0*') THEN 1 ELSE try_cast(page_digits AS BIGINT) END AS page,
        CASE WHEN regexp_full_match(size_digits, '[+-]?0*') THEN 10 ELSE try_cast(size_digits AS BIGINT) END
            AS page_size,
        (page::HUGEINT - 1) * page_size AS skipped,
        coalesce(refusal, CASE
            WHEN page > 0 AND page_size > 0 AND skipped <= 9223372036854775807 THEN 'ok' ELSE 'invalid'
        END) AS outcome
    FROM written
), ranked AS (
    SELECT id, row_number() OVER (ORDER BY id) AS place FROM users
), pages AS (
    SELECT request_id, page, page_size, total, ((total::HUGEINT + page_size - 1) // page_size)::BIGINT AS total_pages,
        coalesce((
            SELECT list(id ORDER BY id) FROM ranked WHERE place > skipped AND place <= skipped + page_size
        ), []) AS user_ids
    FROM (SELECT *, (SELECT count(*) FROM users) AS total FROM numbers WHERE outcome = 'ok')
)
SELECT request_id, outcome, status, p.page, p.page_size, p.total, p.total_pages, p.user_ids
FROM numbers JOIN statuses USING (outcome) LEFT JOIN pages p USING (request_id)
