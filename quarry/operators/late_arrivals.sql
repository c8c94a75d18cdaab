WITH first AS (
  SELECT record_id, MIN(arrived_at) AS arrived_at, arg_min(source, arrived_at) AS source,
         arg_min(event_time, arrived_at) AS event_time, COUNT(*) AS deliveries
  FROM stream_records GROUP BY record_id
), lagged AS (
  SELECT *, epoch(arrived_at) - epoch(event_time) AS lag FROM first
)
SELECT source, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(COUNT(*) AS BIGINT) AS records, CAST(SUM(deliveries) AS BIGINT) AS deliveries,
       CAST(COUNT(*) FILTER (WHERE lag > 60) AS BIGINT) AS late_1m,
       CAST(COUNT(*) FILTER (WHERE lag > 3600) AS BIGINT) AS late_1h,
       CAST(COUNT(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_1d,
       MAX(lag) AS max_lag_seconds
FROM lagged GROUP BY 1, 2
