WITH r AS (
  SELECT DISTINCT ON (run_id) * FROM pipeline_runs
), f AS (
  SELECT * FROM r
  WHERE status = 'failed'
    AND start_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR
    AND start_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT run_id, pipeline, start_time, stage, CAST(g.i AS INTEGER) AS position, error_messages[g.i] AS error_message
FROM f, generate_series(1, len(error_messages)) AS g(i)
WHERE error_messages IS NOT NULL AND len(error_messages) > 0
