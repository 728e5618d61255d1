-- Each successful current record's row count beside the main rows of its source, kind and file.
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
), counts AS (
  SELECT source, sheet_kind, source_file_id, count(*) AS n FROM main_rows GROUP BY ALL
)
SELECT m.source, m.sheet_kind, m.source_file_id, m.row_count AS manifest_rows,
       CAST(coalesce(c.n, 0) AS BIGINT) AS main_rows, CAST(coalesce(c.n, 0) - m.row_count AS BIGINT) AS difference
FROM current m LEFT JOIN counts c USING (source, sheet_kind, source_file_id)
WHERE m.status = 'success'
