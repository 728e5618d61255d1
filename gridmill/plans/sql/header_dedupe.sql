-- Header names per tab version: snake case, n-th repeat suffixed _n, shadowed when repeated further right.
WITH headers AS (
  SELECT DISTINCT file_id, modified_time, tab_title, cells FROM sheet_rows WHERE row_number = 1
), cells AS (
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
  FROM cells
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, modified_time, tab_title, base ORDER BY position) AS n FROM based
), finals AS (
  SELECT *, CASE WHEN n = 1 THEN base ELSE base || '_' || n END AS final FROM numbered
)
SELECT file_id, modified_time, tab_title, CAST(position AS INTEGER) AS position, base, final,
       position < max(position) OVER (PARTITION BY file_id, modified_time, tab_title, final) AS shadowed
FROM finals
