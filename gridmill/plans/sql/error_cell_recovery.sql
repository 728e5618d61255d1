-- Error cells: a string holding the stored raw text where the file keeps one, else the error text.
WITH cells AS (
  SELECT file_id, modified_time, tab_title, row_number,
         unnest(cells) AS c, unnest(generate_series(1, len(cells))) AS position
  FROM (SELECT DISTINCT file_id, modified_time, tab_title, row_number, cells FROM sheet_rows)
)
SELECT DISTINCT file_id, modified_time, tab_title, row_number, CAST(position AS INTEGER) AS position,
       CASE WHEN c.raw IS NOT NULL THEN 'string' ELSE 'error' END AS recovered_type,
       coalesce(c.raw, c.value) AS recovered_value
FROM cells
WHERE c.type = 'error'
