WITH r AS (
  SELECT DISTINCT ON (run_id) *,
         CASE WHEN status IN ('success', 'completed') THEN 'success' ELSE status END AS st
  FROM pipeline_runs
)
SELECT CAST(timezone('UTC', start_time) AS DATE) AS run_date,
       CAST(COUNT(*) AS BIGINT) AS total_runs,
       CAST(COUNT(*) FILTER (WHERE st = 'success') AS BIGINT) AS successful_runs,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE st = 'success') AS BIGINT) AS failed_runs,
       100.0 * COUNT(*) FILTER (WHERE st = 'success') / COUNT(*) AS success_rate,
       CAST(SUM(rows_processed) AS BIGINT) AS total_rows,
       ROUND(SUM(COALESCE(execution_time_seconds, 0)) / COUNT(*), 2) AS avg_execution_seconds,
       COALESCE(list_sort(list(run_id) FILTER (WHERE st = 'failed')), []) AS failed_run_ids
FROM r GROUP BY 1
