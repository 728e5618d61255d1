-- Kept data rows laid onto their tab's final header names: NULL past a short row, cells past the header dropped,
-- the rightmost position supplying a repeated final name.
-- Strings are stripped of the characters Python's str.strip() removes:
-- U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WITH headers AS (
  SELECT DISTINCT file_id, modified_time, tab_title, cells FROM sheet_rows WHERE row_number = 1
), header_cells AS (
  SELECT file_id, modified_time, tab_title, i AS position, cells[i].value AS header
  FROM headers, generate_series(1, len(cells)) AS g(i)
  -- Empty cells at the end of the row are no header cells.
  WHERE len(list_filter(cells[i:], lambda c: c.type <> 'none' AND c.value IS NOT NULL)) > 0
), based AS (
  SELECT *, coalesce(
      nullif(trim(regexp_replace(lower(trim(coalesce(header, ''),
        chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||
        chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||
        chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '[^a-z0-9]+', '_', 'g'), '_'), ''),
      'unnamed') AS base
  FROM header_cells
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, modified_time, tab_title, base ORDER BY position) AS n FROM based
), names AS (
  SELECT file_id, modified_time, tab_title, CASE WHEN n = 1 THEN base ELSE base || '_' || n END AS name,
         max(position) AS position
  FROM numbered GROUP BY ALL
), data_rows AS (
  SELECT DISTINCT file_id, modified_time, tab_title, row_number, cells FROM sheet_rows WHERE row_number >= 2
), data_cells AS (
  SELECT file_id, modified_time, tab_title, row_number,
         unnest(cells) AS c, unnest(generate_series(1, len(cells))) AS position
  FROM data_rows
), recovered AS (
  SELECT file_id, modified_time, tab_title, row_number, position,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN 'string' ELSE c.type END AS type,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN c.raw ELSE c.value END AS value
  FROM data_cells
), canon AS (
  SELECT file_id, modified_time, tab_title, row_number, position, type,
         CASE type
           WHEN 'none' THEN NULL
           WHEN 'time' THEN NULL
           WHEN 'string' THEN nullif(regexp_replace(value,
             '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
             '', 'g'), '')
           WHEN 'float' THEN CASE WHEN CAST(value AS DOUBLE) = floor(CAST(value AS DOUBLE))
                                  THEN CAST(CAST(CAST(value AS DOUBLE) AS HUGEINT) AS VARCHAR)
                                  ELSE value END
           WHEN 'datetime' THEN replace(substr(value, 1, 19), 'T', ' ')
           WHEN 'error' THEN '#VALUE!'
           ELSE value
         END AS canonical,
         type = 'bool' AS is_bool
  FROM recovered
), kept AS (
  SELECT DISTINCT file_id, modified_time, tab_title, row_number
  FROM canon WHERE canonical IS NOT NULL OR type = 'time'
)
SELECT k.file_id, k.modified_time, k.tab_title, k.row_number, n.name, c.canonical AS value,
       coalesce(c.is_bool, false) AS is_bool
FROM kept k
JOIN names n ON n.file_id = k.file_id AND n.modified_time = k.modified_time AND n.tab_title = k.tab_title
LEFT JOIN canon c ON c.file_id = k.file_id AND c.modified_time = k.modified_time AND c.tab_title = k.tab_title
                 AND c.row_number = k.row_number AND c.position = n.position
