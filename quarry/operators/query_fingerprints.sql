SELECT md5(lower(trim(regexp_replace(sql_query, '\s+', ' ', 'g')))) AS fingerprint,
       CAST(COUNT(*) AS BIGINT) AS executions,
       CAST(COUNT(DISTINCT sql_query) AS BIGINT) AS distinct_texts,
       MIN(executed_at) AS first_executed_at,
       MAX(executed_at) AS last_executed_at,
       SUM(execution_time_seconds) AS total_seconds,
       CAST(COUNT(*) FILTER (WHERE error_message IS NOT NULL) AS BIGINT) AS failures,
       CAST(COUNT(*) FILTER (WHERE cached) AS BIGINT) AS cached_hits
FROM query_log GROUP BY 1
