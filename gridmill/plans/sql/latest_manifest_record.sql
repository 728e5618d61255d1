-- Newest manifest write per (file, kind); ties resolved by the remaining columns, largest first.
SELECT source, sheet_kind, source_file_id, source_file_name, source_yyyymm, drive_modified_time, last_ingested_at,
       row_count, status, error_message, md5_checksum, sha1_checksum, sha256_checksum, sheet_title, sheet_id,
       created_manifest_at, updated_manifest_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_file_id, sheet_kind
    ORDER BY updated_manifest_at DESC NULLS LAST, source DESC NULLS LAST, source_file_name DESC NULLS LAST,
             source_yyyymm DESC NULLS LAST, drive_modified_time DESC NULLS LAST, last_ingested_at DESC NULLS LAST,
             row_count DESC NULLS LAST, status DESC NULLS LAST, error_message DESC NULLS LAST,
             md5_checksum DESC NULLS LAST, sha1_checksum DESC NULLS LAST, sha256_checksum DESC NULLS LAST,
             sheet_title DESC NULLS LAST, sheet_id DESC NULLS LAST, created_manifest_at DESC NULLS LAST) AS rn
  FROM manifest_history
)
WHERE rn = 1
