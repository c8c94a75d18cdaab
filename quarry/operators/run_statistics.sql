WITH r AS (
  SELECT DISTINCT ON (run_id) *,
         CASE WHEN status IN ('success', 'completed') THEN 'success' ELSE status END AS st
  FROM pipeline_runs
), w AS (
  SELECT * FROM r
  WHERE start_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR
    AND start_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_runs,
       CAST(COUNT(*) FILTER (WHERE st = 'success') AS BIGINT) AS successful_runs,
       CAST(COUNT(*) FILTER (WHERE st = 'failed') AS BIGINT) AS failed_runs,
       COALESCE(CAST(COUNT(*) FILTER (WHERE st = 'success') AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS success_rate,
       COALESCE(AVG(execution_time_seconds), 0.0) AS avg_duration,
       CAST(COALESCE(SUM(rows_processed), 0) AS BIGINT) AS total_rows,
       COALESCE(CAST(SUM(rows_processed) FILTER (WHERE execution_time_seconds IS NOT NULL) AS DOUBLE)
                / NULLIF(SUM(execution_time_seconds), 0), 0.0) AS throughput,
       COALESCE(AVG(data_quality_score), 0.0) AS avg_quality_score
FROM w
