SELECT o.id AS logout_id, o.user_id, o.ts AS logout_at, i.id AS login_id, i.ts AS login_at,
    (epoch_us(o.ts) - epoch_us(i.ts)) // 1000000 AS seconds
FROM login_logs o
LEFT JOIN logins i ON i.user_id = o.user_id AND i.ts <= o.ts AND i.ts > o.ts - INTERVAL 24 HOUR
WHERE o.success AND o.message = 'Déconnexion' AND o.user_id IS NOT NULL AND o.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY i.ts DESC, i.id DESC) = 1
