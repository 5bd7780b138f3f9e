SELECT table_name, 'email_format' AS rule, concat(id) AS row_key, email
FROM (
    SELECT 'users' AS table_name, id, email FROM users
    UNION ALL SELECT 'account_imports', line_id, email FROM account_imports
)
WHERE NOT regexp_full_match(email, (SELECT pattern FROM email_rule))
