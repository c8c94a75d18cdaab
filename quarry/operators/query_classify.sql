WITH c AS (
  SELECT query_id,
         upper(regexp_extract(trim(regexp_replace(regexp_replace(sql_query, '^(\s*--[^\n]*(\n|$))+', ''), '\s+', ' ', 'g')),
                              '^([A-Za-z]+)', 1)) AS w
  FROM query_log
)
SELECT query_id,
       CASE WHEN w IN ('SELECT', 'WITH') THEN 'select' WHEN w = 'INSERT' THEN 'insert' WHEN w = 'UPDATE' THEN 'update'
            WHEN w = 'DELETE' THEN 'delete' WHEN w IN ('CREATE', 'ALTER', 'DROP', 'TRUNCATE') THEN 'ddl'
            ELSE 'unknown' END AS query_type
FROM c
