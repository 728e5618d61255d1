-- Main rows per source, kind and file month.
SELECT source, sheet_kind, source_yyyymm, count(*) AS row_count FROM main_rows GROUP BY ALL
