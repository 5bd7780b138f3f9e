SELECT ip_address, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (NOT success) AS failures,
    count(*) FILTER (success) AS logins,
    count(DISTINCT attempted_email) FILTER (NOT success) AS emails_failed,
    coalesce(list_sort(list(DISTINCT user_id) FILTER (success AND user_id IS NOT NULL)), []) AS users_entered
FROM login_logs
WHERE ip_address IS NOT NULL AND ts IS NOT NULL AND (NOT success OR message = 'Connexion réussie')
GROUP BY 1, 2 HAVING emails_failed >= 10 AND failures >= 4 * count(*) FILTER (success)
