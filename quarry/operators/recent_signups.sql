SELECT user_id, age, sign_up_date, is_active,
       CAST(DATE '2024-03-31' - sign_up_date AS INTEGER) AS days_since_signup
FROM user_accounts
WHERE sign_up_date >= DATE '2024-03-31' - INTERVAL 7 DAY
