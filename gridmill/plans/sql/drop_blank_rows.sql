-- Data rows with at least one non-blank cell (after error-cell recovery); time cells count as content.
-- Blank: 'none' cells, NULL values, and strings made only of the characters Python's str.strip() removes:
-- U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WITH cells AS (
  SELECT DISTINCT file_id, modified_time, tab_title, row_number,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN 'string' ELSE c.type END AS type,
         CASE WHEN c.type = 'error' AND c.raw IS NOT NULL THEN c.raw ELSE c.value END AS value
  FROM (SELECT file_id, modified_time, tab_title, row_number, unnest(cells) AS c FROM sheet_rows WHERE row_number >= 2)
)
SELECT DISTINCT file_id, modified_time, tab_title, row_number
FROM cells
WHERE type = 'time'
   OR (type = 'string' AND value IS NOT NULL
       AND NOT regexp_full_match(value, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
   OR (type NOT IN ('none', 'string', 'time') AND value IS NOT NULL)
