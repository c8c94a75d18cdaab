SELECT user_id, age, sign_up_date, is_active
FROM user_accounts
WHERE is_active AND age > 30 AND sign_up_date IS NOT NULL
ORDER BY age DESC, user_id ASC
LIMIT 100
