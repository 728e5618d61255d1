-- Newest observation per target file over all listings, with the number of observations.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY modified_time DESC, listed_at DESC, trashed DESC) AS rn,
         count(*) OVER (PARTITION BY file_id) AS observations
  FROM drive_files
)
SELECT r.file_id AS source_file_id, f.source, r.name AS source_file_name, substr(r.name, 15, 6) AS source_yyyymm,
       r.modified_time AS drive_modified_time, r.observations
FROM ranked r JOIN feed_folders f ON r.folder_id = f.folder_id
WHERE r.rn = 1 AND NOT r.trashed AND f.source IS NOT NULL
  AND r.mime_type = 'application/vnd.google-apps.spreadsheet'
  AND regexp_full_match(r.name, 'monthly_order_\p{Nd}{6}')
