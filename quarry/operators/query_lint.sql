WITH c AS (
  SELECT query_id, trim(regexp_replace(sql_query, '\s+', ' ', 'g')) AS t FROM query_log
), f AS (
  SELECT query_id, 'drop_table' AS finding, 'high' AS severity FROM c WHERE regexp_matches(t, '(?i)\bDROP TABLE\b')
  UNION ALL SELECT query_id, 'alter_table', 'high' FROM c WHERE regexp_matches(t, '(?i)\bALTER TABLE\b')
  UNION ALL SELECT query_id, 'create_table', 'high' FROM c WHERE regexp_matches(t, '(?i)\bCREATE TABLE\b')
  UNION ALL SELECT query_id, 'truncate', 'high' FROM c WHERE regexp_matches(t, '(?i)\bTRUNCATE\b')
  UNION ALL SELECT query_id, 'delete_without_where', 'high' FROM c
    WHERE regexp_matches(t, '(?i)\bDELETE FROM [A-Za-z_][A-Za-z0-9_.]*')
      AND NOT regexp_matches(regexp_extract(t, '(?i)^.*\bDELETE FROM [A-Za-z_][A-Za-z0-9_.]*(.*)$', 1), '(?i)\bWHERE\b')
  UNION ALL SELECT query_id, 'update_without_where', 'high' FROM c
    WHERE regexp_matches(t, '(?i)\bUPDATE [A-Za-z_][A-Za-z0-9_.]* SET\b')
      AND NOT regexp_matches(regexp_extract(t, '(?i)^.*\bUPDATE [A-Za-z_][A-Za-z0-9_.]* SET\b(.*)$', 1), '(?i)\bWHERE\b')
  UNION ALL SELECT query_id, 'select_star', 'medium' FROM c WHERE regexp_matches(t, '(?i)\bSELECT \* ?FROM\b')
  UNION ALL SELECT query_id, 'wildcard_like', 'medium' FROM c WHERE regexp_matches(t, '(?i)\bLIKE ?''%[^'']*%''')
  UNION ALL SELECT query_id, 'or_chain', 'medium' FROM c WHERE len(regexp_extract_all(t, '(?i)\bOR\b')) >= 3
  UNION ALL SELECT query_id, 'not_in', 'medium' FROM c WHERE regexp_matches(t, '(?i)\bNOT IN ?\(')
)
SELECT query_id, finding, severity FROM f
