WITH r AS (
  SELECT DISTINCT ON (table_name, version, column_name) * FROM schema_registry
), v AS (
  SELECT DISTINCT table_name, version FROM r
), pairs AS (
  SELECT a.table_name, a.version AS from_version, b.version AS to_version
  FROM v a JOIN v b ON a.table_name = b.table_name AND b.version = a.version + 1
), o AS (
  SELECT p.table_name, p.from_version, p.to_version, r.column_name, r.logical_type, r.required, r.is_key, r.max_length, r.min_value, r.max_value, r.null_count, r.unique_count
  FROM pairs p JOIN r ON r.table_name = p.table_name AND r.version = p.from_version
), n AS (
  SELECT p.table_name, p.from_version, p.to_version, r.column_name, r.logical_type, r.required, r.is_key, r.max_length, r.min_value, r.max_value, r.null_count, r.unique_count
  FROM pairs p JOIN r ON r.table_name = p.table_name AND r.version = p.to_version
), j AS (
  SELECT COALESCE(o.table_name, n.table_name) AS table_name, CAST(COALESCE(o.from_version, n.from_version) AS INTEGER) AS from_version,
         CAST(COALESCE(o.to_version, n.to_version) AS INTEGER) AS to_version, COALESCE(o.column_name, n.column_name) AS column_name,
         o.column_name IS NOT NULL AS has_o, n.column_name IS NOT NULL AS has_n, o.logical_type AS o_logical_type, o.required AS o_required, o.is_key AS o_is_key, o.max_length AS o_max_length, o.min_value AS o_min_value, o.max_value AS o_max_value, o.null_count AS o_null_count, o.unique_count AS o_unique_count, n.logical_type AS n_logical_type, n.required AS n_required, n.is_key AS n_is_key, n.max_length AS n_max_length, n.min_value AS n_min_value, n.max_value AS n_max_value, n.null_count AS n_null_count, n.unique_count AS n_unique_count
  FROM o FULL OUTER JOIN n
    ON o.table_name = n.table_name AND o.from_version = n.from_version AND o.column_name = n.column_name
)
SELECT table_name, from_version, to_version, column_name, 'added' AS change, NULL AS attribute, NULL AS old_value, NULL AS new_value
FROM j WHERE NOT has_o
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'removed', NULL, NULL, NULL FROM j WHERE NOT has_n
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'logical_type' AS attribute,
       CAST(o_logical_type AS VARCHAR) AS old_value, CAST(n_logical_type AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_logical_type IS DISTINCT FROM n_logical_type
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'required' AS attribute,
       CAST(o_required AS VARCHAR) AS old_value, CAST(n_required AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_required IS DISTINCT FROM n_required
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'is_key' AS attribute,
       CAST(o_is_key AS VARCHAR) AS old_value, CAST(n_is_key AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_is_key IS DISTINCT FROM n_is_key
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'max_length' AS attribute,
       CAST(o_max_length AS VARCHAR) AS old_value, CAST(n_max_length AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_max_length IS DISTINCT FROM n_max_length
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'min_value' AS attribute,
       CAST(o_min_value AS VARCHAR) AS old_value, CAST(n_min_value AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_min_value IS DISTINCT FROM n_min_value
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'max_value' AS attribute,
       CAST(o_max_value AS VARCHAR) AS old_value, CAST(n_max_value AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_max_value IS DISTINCT FROM n_max_value
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'null_count' AS attribute,
       CAST(o_null_count AS VARCHAR) AS old_value, CAST(n_null_count AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_null_count IS DISTINCT FROM n_null_count
UNION ALL
SELECT table_name, from_version, to_version, column_name, 'modified' AS change, 'unique_count' AS attribute,
       CAST(o_unique_count AS VARCHAR) AS old_value, CAST(n_unique_count AS VARCHAR) AS new_value
FROM j WHERE has_o AND has_n AND o_unique_count IS DISTINCT FROM n_unique_count
