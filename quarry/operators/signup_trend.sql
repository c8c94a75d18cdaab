SELECT sign_up_date AS signup_date, CAST(COUNT(*) AS BIGINT) AS new_users, CAST(AVG(age) AS DOUBLE) AS avg_age
FROM user_accounts
GROUP BY sign_up_date
ORDER BY sign_up_date DESC
