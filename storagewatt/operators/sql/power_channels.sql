-- Power tags per site: the whole tag must match; every 'PCS' is removed from the inverter code.
WITH tags AS (
    SELECT DISTINCT f.site_id, c.tag
    FROM export_columns c JOIN export_files f USING (file_id)
)
SELECT
    site_id,
    tag,
    regexp_extract(tag, '^BESS([12]) DC Input Power \(kW\) \[Battery Inverter ([^\]]+)\]$', 2) AS inverter,
    replace(regexp_extract(tag, '^BESS([12]) DC Input Power \(kW\) \[Battery Inverter ([^\]]+)\]$', 2), 'PCS', '') AS inv_group,
    TRY_CAST(regexp_extract(tag, '^BESS([12]) DC Input Power \(kW\) \[Battery Inverter ([^\]]+)\]$', 1) AS INTEGER) AS dc_input
FROM tags
WHERE regexp_full_match(tag, 'BESS[12] DC Input Power \(kW\) \[Battery Inverter [^\]]+\]')
