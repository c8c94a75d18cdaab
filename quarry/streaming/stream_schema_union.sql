WITH obj AS (
  SELECT arrived_at, payload FROM stream_records
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
  SELECT arrived_at, unnest(json_keys(payload)) AS key_name, payload FROM obj
), t AS (
  SELECT arrived_at, key_name,
         CASE json_type(payload, '$."' || key_name || '"')
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
              WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS jt
  FROM k
)
SELECT key_name, MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at,
       CAST(COUNT(*) AS BIGINT) AS records, list_sort(list_distinct(list(jt))) AS json_types
FROM t GROUP BY key_name
