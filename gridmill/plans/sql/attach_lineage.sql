-- Lineage of every kept data row of a required tab, for every listed version of every target file.
-- Blank: 'none' cells, NULL values, and strings made only of the characters Python's str.strip() removes:
-- U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WITH current_files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY modified_time DESC, listed_at DESC, trashed DESC) AS rn
    FROM drive_files
  ) WHERE rn = 1 AND NOT trashed
), targets AS (
  SELECT f.source, c.file_id AS source_file_id, c.name AS source_file_name, substr(c.name, 15, 6) AS source_yyyymm
  FROM current_files c JOIN feed_folders f ON c.folder_id = f.folder_id
  WHERE f.source IS NOT NULL
    AND c.mime_type = 'application/vnd.google-apps.spreadsheet'
    AND regexp_full_match(c.name, 'monthly_order_\p{Nd}{6}')
), versions AS (
  SELECT DISTINCT file_id, modified_time FROM drive_files
), cells AS (
  SELECT DISTINCT file_id, modified_time, tab_title, row_number,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN 'string' ELSE c.type END AS type,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN c.raw ELSE c.value END AS value
  FROM (SELECT file_id, modified_time, tab_title, row_number, unnest(cells) AS c FROM sheet_rows WHERE row_number >= 2)
), kept AS (
  SELECT DISTINCT file_id, modified_time, tab_title, row_number
  FROM cells
  WHERE type = 'time'
     OR (type = 'string' AND value IS NOT NULL
         AND NOT regexp_full_match(value, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
     OR (type NOT IN ('none', 'string', 'time') AND value IS NOT NULL)
)
SELECT t.source, k.sheet_kind, t.source_file_id, t.source_file_name, t.source_yyyymm,
       r.row_number AS source_row_number, v.modified_time AS drive_modified_time
FROM targets t
JOIN versions v ON v.file_id = t.source_file_id
JOIN kept r ON r.file_id = v.file_id AND r.modified_time = v.modified_time
JOIN tab_kinds k ON k.tab_title = r.tab_title
