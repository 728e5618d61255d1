-- Per source, kind and status of the current manifest: records, summed row counts, latest load time.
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
SELECT source, sheet_kind, status, count(*) AS file_count, CAST(sum(coalesce(row_count, 0)) AS BIGINT) AS row_count,
       max(last_ingested_at) AS last_ingested_at
FROM current GROUP BY source, sheet_kind, status
