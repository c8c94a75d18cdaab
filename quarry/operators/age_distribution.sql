WITH banded AS (
  SELECT CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
              WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_group, age
  FROM user_accounts WHERE age IS NOT NULL
), g AS (
  SELECT age_group, COUNT(*) AS user_count, AVG(age) AS avg_age_in_group, MIN(age) AS low
  FROM banded GROUP BY age_group
)
SELECT age_group, CAST(user_count AS BIGINT) AS user_count,
       CAST(ROUND(100.0 * user_count / SUM(user_count) OVER (), 2) AS DOUBLE) AS percentage,
       CAST(avg_age_in_group AS DOUBLE) AS avg_age_in_group
FROM g ORDER BY low
