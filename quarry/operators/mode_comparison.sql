WITH r AS (
  SELECT DISTINCT ON (run_id) * FROM pipeline_runs
), ok AS (
  SELECT * FROM r WHERE status IN ('success', 'completed') AND execution_time_seconds > 0
), b AS (
  SELECT CAST(SUM(rows_processed) AS DOUBLE) / SUM(execution_time_seconds) AS bt FROM ok WHERE processing_mode = 'batch'
), s AS (
  SELECT processing_mode, batch_size, CAST(SUM(rows_processed) AS DOUBLE) / SUM(execution_time_seconds) AS tp
  FROM ok WHERE processing_mode IN ('micro_batch', 'streaming') GROUP BY 1, 2
), best AS (
  SELECT * FROM s ORDER BY tp DESC, (processing_mode = 'streaming') DESC, batch_size ASC LIMIT 1
)
SELECT b.bt AS batch_throughput, best.processing_mode AS best_mode, CAST(best.batch_size AS INTEGER) AS best_batch_size,
       best.tp AS best_throughput, (best.tp / b.bt - 1) * 100 AS throughput_gain_pct,
       CASE WHEN best.tp > 1.1 * b.bt THEN 'streaming' WHEN b.bt > 1.1 * best.tp THEN 'batch' ELSE 'comparable' END AS verdict
FROM b, best
