WITH c AS (
  SELECT query_id, sql_query, trim(regexp_replace(sql_query, '\s+', ' ', 'g')) AS t FROM query_log
)
SELECT query_id, score,
       CASE WHEN score <= 2 THEN 'simple' WHEN score <= 5 THEN 'moderate' ELSE 'complex' END AS complexity,
       table_count, query_length
FROM (
SELECT query_id,
       CAST((CASE WHEN regexp_matches(t, '(?i)\bJOIN\b') THEN 2 ELSE 0 END)
          + (CASE WHEN regexp_matches(t, '(?i)\( ?SELECT\b') THEN 3 ELSE 0 END)
          + (CASE WHEN regexp_matches(t, '(?i)\bGROUP BY\b') THEN 1 ELSE 0 END)
          + (CASE WHEN regexp_matches(t, '(?i)\bORDER BY\b') THEN 1 ELSE 0 END)
          + (CASE WHEN regexp_matches(t, '(?i)\bHAVING\b') THEN 2 ELSE 0 END)
          + (CASE WHEN regexp_matches(t, '(?i)(\bOVER ?\(|\bWINDOW\b)') THEN 3 ELSE 0 END)
          + (CASE WHEN regexp_matches(t, '(?i)\bWITH\b') THEN 2 ELSE 0 END)
          + (CASE WHEN regexp_matches(t, '(?i)\bUNION\b') THEN 2 ELSE 0 END) AS INTEGER) AS score,
       CAST(len(regexp_extract_all(t, '(?i)\b(FROM|JOIN) [A-Za-z0-9_]+')) AS INTEGER) AS table_count,
       CAST(length(sql_query) AS INTEGER) AS query_length
FROM c
) s
