-- Per target file (newest version) and kind: is the exact required title present?
WITH current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY modified_time DESC, listed_at DESC, trashed DESC) AS rn
    FROM drive_files
  ) WHERE rn = 1 AND NOT trashed
), targets AS (
  SELECT c.file_id, c.modified_time
  FROM current_files c JOIN feed_folders f ON c.folder_id = f.folder_id
  WHERE f.source IS NOT NULL
    AND c.mime_type = 'application/vnd.google-apps.spreadsheet'
    AND regexp_full_match(c.name, 'monthly_order_\p{Nd}{6}')
), tabs AS (
  SELECT file_id, modified_time, title, max(sheet_id) AS sheet_id FROM sheet_tabs GROUP BY ALL
)
SELECT t.file_id AS source_file_id, k.sheet_kind, tabs.sheet_id IS NOT NULL AS found, tabs.sheet_id
FROM targets t CROSS JOIN tab_kinds k
LEFT JOIN tabs ON tabs.file_id = t.file_id AND tabs.modified_time = t.modified_time AND tabs.title = k.tab_title
