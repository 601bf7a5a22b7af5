-- Paths listed under more than one file id.
SELECT path, min(site_id) AS site_id, count(*) AS n_listings, min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM export_files
GROUP BY path
HAVING count(*) > 1
