WITH r AS (
  SELECT DISTINCT ON (run_id) run_id, pipeline, start_time, status FROM pipeline_runs
), o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY pipeline ORDER BY start_time, run_id) AS rn,
         SUM(CASE WHEN status = 'failed' THEN 0 ELSE 1 END)
           OVER (PARTITION BY pipeline ORDER BY start_time, run_id ROWS UNBOUNDED PRECEDING) AS island
  FROM r
), s AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY pipeline, island ORDER BY start_time, run_id)
            - CASE WHEN island > 0 THEN 1 ELSE 0 END AS streak_length
  FROM o
)
SELECT run_id, pipeline, start_time, CAST(streak_length AS INTEGER) AS streak_length
FROM s WHERE status = 'failed' AND streak_length >= 3
