WITH r AS (
  SELECT DISTINCT ON (run_id) *,
         CASE WHEN status IN ('success', 'completed') THEN 'success' ELSE status END AS st
  FROM pipeline_runs
)
SELECT pipeline, CAST(COUNT(*) AS BIGINT) AS total_runs,
       CAST(COUNT(*) FILTER (WHERE st = 'running') AS BIGINT) AS running_runs,
       arg_max(run_id, (start_time, run_id)) AS last_run_id,
       arg_max(st, (start_time, run_id)) AS last_status,
       MAX(start_time) AS last_start_time,
       MAX(start_time) FILTER (WHERE st = 'failed') AS last_failed_at
FROM r GROUP BY pipeline
