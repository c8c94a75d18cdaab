WITH r AS (
  SELECT DISTINCT ON (run_id) *,
         CASE WHEN status IN ('success', 'completed') THEN 'success' ELSE status END AS st
  FROM pipeline_runs
)
SELECT run_id, 'SLOW_EXECUTION' AS alert_type, pipeline, COALESCE(end_time, start_time) AS alert_time
FROM r WHERE execution_time_seconds > 300
UNION ALL
SELECT run_id, 'PIPELINE_FAILURE', pipeline, COALESCE(end_time, start_time) FROM r WHERE st = 'failed'
UNION ALL
SELECT run_id, 'DATA_QUALITY_ISSUE', pipeline, COALESCE(end_time, start_time) FROM r WHERE data_quality_score < 80
