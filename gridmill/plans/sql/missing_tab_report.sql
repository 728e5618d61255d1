-- Required tabs absent from target workbooks' newest versions, with a near-miss title (equal only after stripping whitespace).
WITH current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY modified_time DESC, listed_at DESC, trashed DESC) AS rn
    FROM drive_files
  ) WHERE rn = 1 AND NOT trashed
), targets AS (
  SELECT f.source, c.file_id AS source_file_id, substr(c.name, 15, 6) AS source_yyyymm, c.modified_time AS drive_modified_time
  FROM current_files c JOIN feed_folders f ON c.folder_id = f.folder_id
  WHERE f.source IS NOT NULL
    AND c.mime_type = 'application/vnd.google-apps.spreadsheet'
    AND regexp_full_match(c.name, 'monthly_order_\p{Nd}{6}')
), tabs AS (
  SELECT DISTINCT file_id, modified_time, title FROM sheet_tabs
), missing AS (
  SELECT t.*, k.sheet_kind, k.tab_title
  FROM targets t CROSS JOIN tab_kinds k
  WHERE NOT EXISTS (
    SELECT 1 FROM tabs WHERE tabs.file_id = t.source_file_id AND tabs.modified_time = t.drive_modified_time AND tabs.title = k.tab_title
  )
), near AS (
  SELECT m.source_file_id, m.sheet_kind, min(tabs.title) AS near_miss_title
  FROM missing m JOIN tabs ON tabs.file_id = m.source_file_id AND tabs.modified_time = m.drive_modified_time
  WHERE trim(tabs.title,
        chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||
        chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||
        chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = m.tab_title
    AND tabs.title <> m.tab_title
  GROUP BY ALL
)
SELECT m.source, m.source_yyyymm, m.source_file_id, m.sheet_kind,
       EXISTS (SELECT 1 FROM read_errors e WHERE e.stage = 'inspect' AND e.file_id = m.source_file_id
               AND e.modified_time = m.drive_modified_time) AS unreadable,
       n.near_miss_title
FROM missing m LEFT JOIN near n USING (source_file_id, sheet_kind)
