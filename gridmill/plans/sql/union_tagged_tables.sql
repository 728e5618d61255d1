-- Current manifest records of configured sources and known kinds, tagged with source and kind.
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
)
SELECT source, sheet_kind, source_yyyymm, source_file_id, source_file_name, row_count, status, error_message, last_ingested_at
FROM current
WHERE source IN (SELECT source FROM feed_folders WHERE source IS NOT NULL)
  AND sheet_kind IN (SELECT sheet_kind FROM tab_kinds)
