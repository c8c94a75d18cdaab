WITH cur AS (
  SELECT DISTINCT ON (column_name) * FROM schema_registry
  WHERE table_name = 'users' AND version = (SELECT MAX(version) FROM schema_registry WHERE table_name = 'users')
)
SELECT column_name || '_not_null' AS rule_name, column_name, 'null_percentage' AS rule_type, 'error' AS severity,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, 0.0 AS max_percentage
FROM cur WHERE required
UNION ALL
SELECT column_name || '_range', column_name, 'value_range', 'warning', min_value, max_value, CAST(NULL AS DOUBLE)
FROM cur WHERE min_value IS NOT NULL OR max_value IS NOT NULL
UNION ALL
SELECT column_name || '_unique', column_name, 'unique', 'error', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM cur WHERE is_key
