-- Current native spreadsheets named monthly_order_ + six Unicode digits, in a configured feed folder.
WITH current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY modified_time DESC, listed_at DESC, trashed DESC) AS rn
    FROM drive_files
  ) WHERE rn = 1 AND NOT trashed
)
SELECT f.source, c.file_id AS source_file_id, c.name AS source_file_name, substr(c.name, 15, 6) AS source_yyyymm,
       c.modified_time AS drive_modified_time, c.web_url, c.md5_checksum, c.sha256_checksum
FROM current_files c JOIN feed_folders f ON c.folder_id = f.folder_id
WHERE f.source IS NOT NULL
  AND c.mime_type = 'application/vnd.google-apps.spreadsheet'
  AND regexp_full_match(c.name, 'monthly_order_\p{Nd}{6}')
