-- Files grouped by their exact ordered header.
WITH cols AS (
    SELECT DISTINCT file_id, col_pos, tag FROM export_columns
), headers AS (
    SELECT file_id, list(tag ORDER BY col_pos) AS header FROM cols GROUP BY file_id
)
SELECT min(file_id) AS first_file_id, count(*) AS n_files, CAST(len(header) AS INTEGER) AS n_columns
FROM headers
GROUP BY header
