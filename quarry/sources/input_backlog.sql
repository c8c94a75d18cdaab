WITH p AS (
  SELECT f.* FROM inbox_files f
  WHERE (regexp_extract(f.path, '\.([^./]*)$', 1) IN ('csv', 'json'))
    AND f.file_id NOT IN (SELECT file_id FROM file_manifest)
)
SELECT CAST(COUNT(*) AS BIGINT) AS pending_files,
       CAST(COALESCE(SUM(size_bytes), 0) AS BIGINT) AS pending_bytes,
       MIN(landed_at) AS oldest_landed_at,
       COUNT(*) > 100 AS warning
FROM p
