SELECT CAST(date_trunc('month', sign_up_date) AS DATE) AS signup_period,
       CAST(COUNT(*) AS BIGINT) AS total_users,
       CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_users,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE is_active) / COUNT(*), 2) AS DOUBLE) AS activity_rate
FROM user_accounts
WHERE sign_up_date IS NOT NULL
GROUP BY 1
ORDER BY 1 DESC
LIMIT 12
