-- Canonical text of every data cell, after error-cell recovery (an error cell with stored raw text is a string).
-- Strings lose the characters Python's str.strip() removes at either end:
-- U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WITH rows AS (
  SELECT DISTINCT file_id, modified_time, tab_title, row_number, cells FROM sheet_rows WHERE row_number >= 2
), cells AS (
  SELECT file_id, modified_time, tab_title, row_number,
         unnest(cells) AS c, unnest(generate_series(1, len(cells))) AS position
  FROM rows
), recovered AS (
  SELECT file_id, modified_time, tab_title, row_number, CAST(position AS INTEGER) AS position,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN 'string' ELSE c.type END AS type,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN c.raw ELSE c.value END AS value
  FROM cells
), stripped AS (
  SELECT *, regexp_replace(value,
           '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS trimmed
  FROM recovered
)
SELECT DISTINCT file_id, modified_time, tab_title, row_number, position,
       CASE type
         WHEN 'none' THEN NULL
         WHEN 'time' THEN NULL
         WHEN 'string' THEN nullif(trimmed, '')
         WHEN 'float' THEN CASE WHEN CAST(value AS DOUBLE) = floor(CAST(value AS DOUBLE))
                                THEN CAST(CAST(CAST(value AS DOUBLE) AS HUGEINT) AS VARCHAR)
                                ELSE value END
         WHEN 'datetime' THEN replace(substr(value, 1, 19), 'T', ' ')
         WHEN 'error' THEN '#VALUE!'
         ELSE value
       END AS canonical,
       type = 'bool' AS is_bool,
       type = 'time' AS unsupported
FROM stripped
