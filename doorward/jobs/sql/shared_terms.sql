-- Terms that the other statements build on.
WITH
email_rule AS (
    SELECT '[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]+@' || label || '(\.' || label || ')*' AS pattern
    FROM (SELECT '[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?' AS label)
),
logins AS (SELECT * FROM login_logs WHERE success AND message = 'Connexion réussie'),
grants AS (
    SELECT DISTINCT rp.role_id, p.id AS permission_id, p.name, p.resource, p.action
    FROM role_permissions rp JOIN permissions p ON p.id = rp.permission_id
),
holds AS (
    SELECT DISTINCT ur.user_id, g.permission_id, g.name, g.resource, g.action
    FROM user_roles ur JOIN grants g USING (role_id) JOIN users u ON u.id = ur.user_id
),
profiles AS (
    SELECT u.id AS user_id, u.email, u.last_name, u.first_name, u.active, u.created_at, u.updated_at,
        coalesce((
            SELECT list_sort(list(DISTINCT r.name))
            FROM user_roles ur JOIN access_roles r ON r.id = ur.role_id WHERE ur.user_id = u.id
        ), []) AS roles,
        coalesce((
            SELECT list(h.name ORDER BY h.resource, h.action, h.name) FROM holds h WHERE h.user_id = u.id
        ), []) AS permission_names
    FROM users u
),
email_owners AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1),
last_user AS (
    SELECT greatest(max(id), 0) AS id
    FROM (
        SELECT id FROM users UNION ALL SELECT user_id FROM user_roles
        UNION ALL SELECT user_id FROM sessions UNION ALL SELECT user_id FROM login_logs
    )
),
usable_sessions AS (
    SELECT s.* FROM sessions s JOIN users u ON u.id = s.user_id
    WHERE s.active AND u.active
    QUALIFY row_number() OVER (PARTITION BY s.token ORDER BY s.expires_at DESC, s.id DESC) = 1
),
decisions AS (
    SELECT r.request_id, r.ts, r.resource, s.user_id,
        CASE
            WHEN coalesce(r.token, '') = '' THEN 'missing_token'
            WHEN s.id IS NULL THEN 'invalid_token'
            WHEN r.resource IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM holds h WHERE h.user_id = s.user_id AND h.resource = r.resource AND h.action = r.action
            ) THEN 'forbidden'
            ELSE 'allowed'
        END AS outcome
    FROM (SELECT DISTINCT * FROM access_requests) r
    LEFT JOIN usable_sessions s ON s.token = nullif(r.token, '') AND s.expires_at > r.ts
),
calls AS (
    SELECT c.*, s.id AS session_id, s.expires_at, s.user_id AS caller_id,
        CASE
            WHEN coalesce(c.token, '') = '' THEN 'missing_token'
            WHEN s.id IS NULL THEN 'invalid_token'
            WHEN c.needs IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM holds h WHERE h.user_id = s.user_id AND h.resource = 'users' AND h.action = c.needs
            ) THEN 'forbidden'
        END AS refusal
    FROM (
        SELECT DISTINCT *,
            CASE endpoint
                WHEN 'list_users' THEN 'read' WHEN 'get_user' THEN 'read'
                WHEN 'update_user' THEN 'write' WHEN 'delete_user' THEN 'delete'
            END AS needs
        FROM api_calls
    ) c
    LEFT JOIN usable_sessions s ON s.token = nullif(c.token, '') AND s.expires_at > c.ts
),
update_outcomes AS (
    SELECT request_id, ts, caller_id, target_id, left(last_name, 100) AS last_name,
        left(first_name, 100) AS first_name, active,
        coalesce(refusal, CASE
            WHEN target_id IS NULL THEN 'invalid'
            WHEN target_id NOT IN (SELECT id FROM users) THEN 'not_found'
            WHEN length(rtrim(c.last_name, ' ')) > 100 OR length(rtrim(c.first_name, ' ')) > 100 THEN 'invalid'
            ELSE 'updated'
        END) AS outcome
    FROM calls c WHERE endpoint = 'update_user'
),
last_updates AS (
    SELECT *, count(*) OVER (PARTITION BY target_id) AS updates FROM update_outcomes WHERE outcome = 'updated'
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY ts DESC, request_id DESC) = 1
),
delete_outcomes AS (
    SELECT request_id, target_id,
        coalesce(objection, CASE
            WHEN row_number() OVER (PARTITION BY target_id, objection ORDER BY ts, request_id) = 1 THEN 'deleted'
            ELSE 'not_found'
        END) AS outcome
    FROM (
        SELECT *, coalesce(refusal, CASE
            WHEN target_id IS NULL THEN 'invalid'
            WHEN target_id = caller_id THEN 'self_delete'
            WHEN target_id NOT IN (SELECT id FROM users) THEN 'not_found'
        END) AS objection
        FROM calls WHERE endpoint = 'delete_user'
    )
),
logout_outcomes AS (
    SELECT request_id, ts, session_id, caller_id,
        coalesce(refusal, CASE
            WHEN row_number() OVER (PARTITION BY session_id ORDER BY ts, request_id) = 1 THEN 'logged_out'
            ELSE 'invalid_token'
        END) AS outcome
    FROM calls WHERE endpoint = 'logout'
),
login_outcomes AS (
    SELECT a.request_id, a.ts, a.email,
        CASE
            WHEN coalesce(a.email, '') = '' OR coalesce(a.password, '') = '' THEN 'missing_fields'
            WHEN length(rtrim(a.email, ' ')) > 255 THEN 'invalid'
            WHEN u.id IS NULL THEN 'unknown_email'
            WHEN u.active IS NOT TRUE THEN 'disabled'
            WHEN u.password_hash <> 'sha256$' || u.salt || '$' || sha256(u.salt || a.password) THEN 'wrong_password'
            ELSE 'logged_in'
        END AS outcome,
        CASE outcome
            WHEN 'unknown_email' THEN 'Email inexistant'
            WHEN 'disabled' THEN 'Compte désactivé'
            WHEN 'wrong_password' THEN 'Mot de passe incorrect'
            WHEN 'logged_in' THEN 'Connexion réussie'
        END AS message,
        CASE WHEN message IS NOT NULL THEN u.id END AS user_id,
        CASE WHEN outcome = 'logged_in' THEN a.ts + INTERVAL 24 HOUR END AS expires_at
    FROM (SELECT DISTINCT * FROM login_attempts) a
    LEFT JOIN (SELECT *, split_part(password_hash, '$', 2) AS salt FROM email_owners) u ON u.email = a.email
),
bodies AS (
    SELECT request_id, ts, fields IS NOT NULL AS readable, fields ->> '$.email' AS email,
        fields ->> '$.password' AS password, fields ->> '$.nom' AS last_name, fields ->> '$.prenom' AS first_name
    FROM (
        SELECT DISTINCT request_id, ts,
            CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS fields
        FROM registrations
    )
),
import_outcomes AS (
    SELECT i.*, u.id AS stored_id,
        coalesce(fault, CASE
            WHEN row_number() OVER (
                PARTITION BY i.email, fault ORDER BY i.updated_at DESC NULLS LAST, line_id DESC
            ) > 1 THEN 'superseded'
            WHEN u.id IS NULL THEN 'inserted'
            WHEN i.updated_at IS NOT NULL AND (u.updated_at IS NULL OR u.updated_at < i.updated_at) THEN 'updated'
            ELSE 'stale'
        END) AS outcome
    FROM (
        SELECT *, CASE
            WHEN email IS NULL OR password_hash IS NULL THEN 'missing_field'
            WHEN length(rtrim(email, ' ')) > 255 OR length(rtrim(password_hash, ' ')) > 255
                OR length(rtrim(last_name, ' ')) > 100 OR length(rtrim(first_name, ' ')) > 100 THEN 'too_long'
            WHEN NOT regexp_full_match(email, (SELECT pattern FROM email_rule)) THEN 'bad_email'
        END AS fault
        FROM account_imports
    ) i
    LEFT JOIN email_owners u ON u.email = i.email
),
statuses AS (
    SELECT unnest(outcomes) AS outcome, status
    FROM (VALUES
        (200, ['ok', 'allowed', 'logged_in', 'logged_out', 'updated', 'deleted']),
        (201, ['created']),
        (400, ['bad_body', 'missing_fields', 'self_delete']),
        (401, ['missing_token', 'invalid_token', 'unknown_email', 'wrong_password']),
        (403, ['forbidden', 'disabled']),
        (404, ['not_found']),
        (409, ['email_taken']),
        (500, ['invalid'])
    ) listed(status, outcomes)
)
