-- Null and NaN counts per file and power tag of its header (the tag's telemetry column is named by field).
WITH power AS (
    SELECT DISTINCT file_id, tag, field
    FROM export_columns
    WHERE regexp_full_match(tag, 'BESS[12] DC Input Power \(kW\) \[Battery Inverter [^\]]+\]')
), readings AS (
    UNPIVOT telemetry ON COLUMNS('sig_.*') INTO NAME field VALUE reading
), counts AS (
    SELECT file_id, field, count(*) FILTER (WHERE isnan(reading)) AS n_nan
    FROM readings GROUP BY file_id, field
), rows_per_file AS (
    SELECT file_id, count(*) AS n_rows FROM telemetry GROUP BY file_id
)
SELECT p.file_id, p.tag,
    coalesce(r.n_rows, 0) AS n_rows,
    coalesce(r.n_rows, 0) - coalesce(v.n_present, 0) AS n_null,
    coalesce(c.n_nan, 0) AS n_nan
FROM power p
LEFT JOIN rows_per_file r USING (file_id)
LEFT JOIN counts c ON c.file_id = p.file_id AND c.field = p.field
LEFT JOIN (SELECT file_id, field, count(*) AS n_present FROM readings GROUP BY file_id, field) v
    ON v.file_id = p.file_id AND v.field = p.field
