SELECT query_id, executed_at, sql_query, execution_time_seconds, row_count, cached, error_message
FROM query_log
ORDER BY executed_at DESC, query_id DESC
LIMIT 50
