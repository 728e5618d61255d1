-- Newest observation per file (version time, then listing time); trashed files dropped.
SELECT file_id, folder_id, name, mime_type, modified_time, web_url, md5_checksum, sha256_checksum
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY modified_time DESC, listed_at DESC, trashed DESC) AS rn
  FROM drive_files
)
WHERE rn = 1 AND NOT trashed
