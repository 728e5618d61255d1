-- Distinct tabs of each target file's newest version.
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
)
SELECT DISTINCT t.file_id, t.modified_time, t.title, t.sheet_id, t.sheet_index, t.grid_rows, t.grid_columns
FROM sheet_tabs t JOIN targets USING (file_id, modified_time)
