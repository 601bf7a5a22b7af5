-- Each listed file classified by the lower-cased suffix of its last path component, with its row count.
WITH named AS (
    SELECT file_id, site_id, lower(regexp_extract(regexp_extract(path, '([^/\\]*)$', 1), '(\.[^.]*)$', 1)) AS suffix
    FROM export_files
), counted AS (
    SELECT file_id, count(*) AS n_rows FROM telemetry GROUP BY file_id
)
SELECT
    n.file_id,
    n.site_id,
    n.suffix,
    CASE WHEN n.suffix = '.csv' THEN 'csv' WHEN n.suffix IN ('.parquet', '.pq') THEN 'parquet' END AS format,
    n.suffix IN ('.csv', '.parquet', '.pq') AS accepted,
    coalesce(c.n_rows, 0) AS n_rows
FROM named n LEFT JOIN counted c USING (file_id)
