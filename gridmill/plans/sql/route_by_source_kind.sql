-- Every configured source x kind x role with its table name and row count.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file_id, sheet_kind
      ORDER BY updated_manifest_at DESC NULLS LAST, source DESC NULLS LAST, source_file_name DESC NULLS LAST,
               source_yyyymm DESC NULLS LAST, drive_modified_time DESC NULLS LAST, last_ingested_at DESC NULLS LAST,
               row_count DESC NULLS LAST, status DESC NULLS LAST, error_message DESC NULLS LAST,
               md5_checksum DESC NULLS LAST, sha1_checksum DESC NULLS LAST, sha256_checksum DESC NULLS LAST,
               sheet_title DESC NULLS LAST, sheet_id DESC NULLS LAST, created_manifest_at DESC NULLS LAST) AS rn
    FROM manifest_history
  ) WHERE rn = 1
), grid AS (
  SELECT DISTINCT f.source, k.sheet_kind, r.role
  FROM feed_folders f CROSS JOIN tab_kinds k CROSS JOIN (VALUES ('main'), ('manifest')) r(role)
  WHERE f.source IS NOT NULL
), counts AS (
  SELECT source, sheet_kind, 'main' AS role, count(*) AS n FROM main_rows GROUP BY ALL
  UNION ALL
  SELECT source, sheet_kind, 'manifest' AS role, count(*) AS n FROM current GROUP BY ALL
)
SELECT g.source, g.sheet_kind, g.role,
       'monthly_' || g.sheet_kind || '_' || g.source || CASE WHEN g.role = 'manifest' THEN '_ingestion_manifest' ELSE '' END AS table_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM grid g LEFT JOIN counts c USING (source, sheet_kind, role)
