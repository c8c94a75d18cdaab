WITH a AS (
  SELECT COUNT(*) AS total,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS no_id,
         COUNT(*) FILTER (WHERE age IS NULL) AS no_age,
         COUNT(*) FILTER (WHERE age < 0 OR age > 150) AS bad_age,
         COUNT(*) FILTER (WHERE sign_up_date IS NULL) AS no_date
  FROM user_accounts
)
SELECT 'Total Records' AS metric, CAST(total AS BIGINT) AS value, '' AS percentage FROM a
UNION ALL SELECT 'Missing User IDs', CAST(no_id AS BIGINT), printf('%.2f%%', ROUND(100.0 * no_id / total, 2)) FROM a
UNION ALL SELECT 'Missing Ages', CAST(no_age AS BIGINT), printf('%.2f%%', ROUND(100.0 * no_age / total, 2)) FROM a
UNION ALL SELECT 'Invalid Ages', CAST(bad_age AS BIGINT), printf('%.2f%%', ROUND(100.0 * bad_age / total, 2)) FROM a
UNION ALL SELECT 'Missing Signup Dates', CAST(no_date AS BIGINT), printf('%.2f%%', ROUND(100.0 * no_date / total, 2)) FROM a
