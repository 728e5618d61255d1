-- initial without a record; modified if not a success, timeless or older than the file; else skip.
WITH current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY modified_time DESC, listed_at DESC, trashed DESC) AS rn
    FROM drive_files
  ) WHERE rn = 1 AND NOT trashed
), targets AS (
  SELECT f.source, c.file_id AS source_file_id, c.name AS source_file_name, substr(c.name, 15, 6) AS source_yyyymm,
         c.modified_time AS drive_modified_time
  FROM current_files c JOIN feed_folders f ON c.folder_id = f.folder_id
  WHERE f.source IS NOT NULL
    AND c.mime_type = 'application/vnd.google-apps.spreadsheet'
    AND regexp_full_match(c.name, 'monthly_order_\p{Nd}{6}')
), current AS (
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
), decided AS (
  SELECT t.source, t.source_file_id, t.source_yyyymm, t.drive_modified_time, k.sheet_kind,
         m.status AS m_status, m.drive_modified_time AS m_drive_modified_time,
         CASE WHEN m.source_file_id IS NULL THEN 'initial'
              WHEN m.status IS DISTINCT FROM 'success' THEN 'modified'
              WHEN m.drive_modified_time IS NULL THEN 'modified'
              WHEN t.drive_modified_time > m.drive_modified_time THEN 'modified'
              ELSE 'skip' END AS decision
  FROM targets t CROSS JOIN tab_kinds k
  LEFT JOIN current m ON m.source_file_id = t.source_file_id AND m.sheet_kind = k.sheet_kind
)
SELECT source_file_id, sheet_kind, decision FROM decided
