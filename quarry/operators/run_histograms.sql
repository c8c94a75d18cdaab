WITH r AS (
  SELECT DISTINCT ON (run_id) *,
         CASE WHEN status IN ('success', 'completed') THEN 'success' ELSE status END AS st
  FROM pipeline_runs
), b(le) AS (
  VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0), (2.5), (5.0), (7.5), (10.0)
), obs AS (
  SELECT 'duration_seconds' AS metric, execution_time_seconds AS x FROM r WHERE execution_time_seconds IS NOT NULL
  UNION ALL
  SELECT 'quality_score', data_quality_score FROM r WHERE data_quality_score > 0
)
SELECT 'runs_total' AS metric, st AS label, CAST(NULL AS DOUBLE) AS le, CAST(COUNT(*) AS DOUBLE) AS value FROM r GROUP BY st
UNION ALL
SELECT m.metric, NULL, CAST(b.le AS DOUBLE), CAST((SELECT COUNT(*) FROM obs o WHERE o.metric = m.metric AND o.x <= b.le) AS DOUBLE)
FROM (VALUES ('duration_seconds'), ('quality_score')) m(metric), b
UNION ALL
SELECT m.metric, NULL, CAST('inf' AS DOUBLE), CAST((SELECT COUNT(*) FROM obs o WHERE o.metric = m.metric) AS DOUBLE)
FROM (VALUES ('duration_seconds'), ('quality_score')) m(metric)
UNION ALL
SELECT m.metric, 'count', NULL, CAST((SELECT COUNT(*) FROM obs o WHERE o.metric = m.metric) AS DOUBLE)
FROM (VALUES ('duration_seconds'), ('quality_score')) m(metric)
UNION ALL
SELECT m.metric, 'sum', NULL, CAST(COALESCE((SELECT SUM(x) FROM obs o WHERE o.metric = m.metric), 0) AS DOUBLE)
FROM (VALUES ('duration_seconds'), ('quality_score')) m(metric)
