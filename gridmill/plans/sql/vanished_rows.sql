-- Main rows whose order line no kept row of their tab has, at the newest version of their workbook.
WITH aligned AS (
  {align_ragged_rows}
), targets AS (
  {select_target_files}
), resolved AS (
  {resolve_required_tabs}
), judged AS (
  SELECT t.source_file_id, r.sheet_kind, k.tab_title, t.drive_modified_time AS modified_time
  FROM targets t JOIN resolved r USING (source_file_id) JOIN tab_kinds k USING (sheet_kind)
  WHERE r.found AND NOT EXISTS (
    SELECT 1 FROM read_errors e WHERE e.file_id = t.source_file_id AND e.modified_time = t.drive_modified_time
                                  AND (e.stage <> 'tab' OR e.tab_title = k.tab_title))
), lines AS (
  SELECT j.source_file_id, j.sheet_kind, row_number,
         max(value) FILTER (name = 'order_name') AS order_name, max(value) FILTER (name = 'lineitem_id') AS lineitem_id
  FROM judged j JOIN aligned a ON a.file_id = j.source_file_id AND a.tab_title = j.tab_title AND a.modified_time = j.modified_time
  GROUP BY ALL
)
SELECT m.source, m.sheet_kind, m.source_file_id, m.source_yyyymm, m.source_row_number, m.order_name, m.lineitem_id, m.updated_at, m.drive_modified_time
FROM main_rows m JOIN judged j ON j.source_file_id = m.source_file_id AND j.sheet_kind = m.sheet_kind
WHERE m.order_name IS NOT NULL AND m.lineitem_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM lines l WHERE l.source_file_id = m.source_file_id AND l.sheet_kind = m.sheet_kind
                          AND l.order_name = m.order_name AND l.lineitem_id = m.lineitem_id)
