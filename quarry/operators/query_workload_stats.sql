WITH c AS (
  SELECT *, upper(regexp_extract(trim(regexp_replace(regexp_replace(sql_query, '^(\s*--[^\n]*(\n|$))+', ''), '\s+', ' ', 'g')),
                                 '^([A-Za-z]+)', 1)) AS w
  FROM query_log
), t AS (
  SELECT *, CASE WHEN w IN ('SELECT', 'WITH') THEN 'select' WHEN w = 'INSERT' THEN 'insert' WHEN w = 'UPDATE' THEN 'update'
                 WHEN w = 'DELETE' THEN 'delete' WHEN w IN ('CREATE', 'ALTER', 'DROP', 'TRUNCATE') THEN 'ddl'
                 ELSE 'unknown' END AS query_type
  FROM c
), g AS (
  SELECT query_type, * EXCLUDE (query_type) FROM t
  UNION ALL
  SELECT 'all' AS query_type, * EXCLUDE (query_type) FROM t
)
SELECT query_type, CAST(COUNT(*) AS BIGINT) AS total_queries,
       CAST(COUNT(*) FILTER (WHERE error_message IS NULL) AS BIGINT) AS successful,
       100.0 * COUNT(*) FILTER (WHERE error_message IS NULL) / COUNT(*) AS success_rate,
       AVG(execution_time_seconds) FILTER (WHERE error_message IS NULL) AS avg_seconds,
       MIN(execution_time_seconds) FILTER (WHERE error_message IS NULL) AS min_seconds,
       MAX(execution_time_seconds) FILTER (WHERE error_message IS NULL) AS max_seconds,
       CAST(SUM(row_count) FILTER (WHERE error_message IS NULL) AS BIGINT) AS total_rows,
       AVG(row_count) FILTER (WHERE error_message IS NULL) AS avg_rows
FROM g GROUP BY query_type
