-- Tags that mention DC input power but fail the whole-tag power grammar, with the files holding them.
WITH tags AS (
    SELECT DISTINCT f.site_id, c.file_id, c.tag
    FROM export_columns c JOIN export_files f USING (file_id)
)
SELECT site_id, tag, count(*) AS n_files
FROM tags
WHERE contains(tag, 'DC Input Power')
  AND NOT regexp_full_match(tag, 'BESS[12] DC Input Power \(kW\) \[Battery Inverter [^\]]+\]')
GROUP BY site_id, tag
