-- Order lines added, removed or edited between consecutive versions of each tab of a known kind.
-- A column's values are compared as sorted lists over all rows of the line; a column that a version lacks holds NULLs.
WITH aligned AS (
  {align_ragged_rows}
), kept AS (
  {drop_blank_rows}
), versions AS (
  SELECT file_id, tab_title, sheet_kind, modified_time,
         lag(modified_time) OVER (PARTITION BY file_id, tab_title ORDER BY modified_time) AS previous_time
  FROM (SELECT DISTINCT file_id, tab_title, modified_time FROM sheet_rows) JOIN tab_kinds USING (tab_title)
), named AS (
  SELECT file_id, tab_title, modified_time, row_number,
         max(value) FILTER (name = 'order_name') AS order_name, max(value) FILTER (name = 'lineitem_id') AS lineitem_id
  FROM kept LEFT JOIN aligned USING (file_id, tab_title, modified_time, row_number) GROUP BY ALL
), lines AS (
  SELECT file_id, tab_title, modified_time, struct_pack(o := order_name, l := lineitem_id) AS line, count(*) AS n FROM named GROUP BY ALL
), columns AS (
  SELECT file_id, tab_title, modified_time, struct_pack(o := order_name, l := lineitem_id) AS line, name,
         list(value ORDER BY value NULLS FIRST) AS vals
  FROM named JOIN aligned USING (file_id, tab_title, modified_time, row_number) GROUP BY ALL
), later AS (
  SELECT v.file_id, v.tab_title, v.previous_time, v.modified_time, line, n FROM versions v JOIN lines USING (file_id, tab_title, modified_time)
  WHERE previous_time IS NOT NULL
), earlier AS (
  SELECT v.file_id, v.tab_title, v.previous_time, v.modified_time, line, n
  FROM versions v JOIN lines p ON p.file_id = v.file_id AND p.tab_title = v.tab_title AND p.modified_time = v.previous_time
), both_sides AS (
  SELECT file_id, tab_title, previous_time, modified_time, line, e.n AS n_earlier, l.n AS n_later
  FROM earlier e FULL JOIN later l USING (file_id, tab_title, previous_time, modified_time, line)
), differing AS (
  SELECT b.file_id, b.tab_title, b.modified_time, b.line, list(DISTINCT c.name ORDER BY c.name) AS names
  FROM both_sides b
  JOIN columns c ON c.file_id = b.file_id AND c.tab_title = b.tab_title AND c.line = b.line AND c.modified_time IN (b.previous_time, b.modified_time)
  LEFT JOIN columns x ON x.file_id = b.file_id AND x.tab_title = b.tab_title AND x.line = b.line AND x.name = c.name
                     AND x.modified_time = CASE WHEN c.modified_time = b.modified_time THEN b.previous_time ELSE b.modified_time END
  WHERE n_earlier IS NOT NULL AND n_later IS NOT NULL
    AND c.vals IS DISTINCT FROM coalesce(x.vals, list_resize(CAST([] AS VARCHAR[]), CASE WHEN c.modified_time = b.modified_time THEN n_earlier ELSE n_later END))
  GROUP BY ALL
)
SELECT b.file_id AS source_file_id, sheet_kind, b.previous_time, b.modified_time AS drive_modified_time, b.line.o AS order_name, b.line.l AS lineitem_id,
       CASE WHEN n_earlier IS NULL THEN 'added' WHEN n_later IS NULL THEN 'removed' ELSE 'edited' END AS change, d.names AS changed_columns
FROM both_sides b JOIN tab_kinds USING (tab_title)
LEFT JOIN differing d ON d.file_id = b.file_id AND d.tab_title = b.tab_title AND d.modified_time = b.modified_time AND d.line = b.line
WHERE n_earlier IS NULL OR n_later IS NULL OR d.names IS NOT NULL
