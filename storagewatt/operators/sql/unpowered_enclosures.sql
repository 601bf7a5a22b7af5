-- Enclosures on an input no power tag meters, and enclosures the split leaves unassigned (dc_input null).
WITH tags AS (
    SELECT DISTINCT f.site_id, c.tag
    FROM export_columns c JOIN export_files f USING (file_id)
), channels AS (
    SELECT DISTINCT site_id,
        replace(regexp_extract(tag, '^BESS([12]) DC Input Power \(kW\) \[Battery Inverter ([^\]]+)\]$', 2), 'PCS', '') AS inv_group,
        TRY_CAST(regexp_extract(tag, '^BESS([12]) DC Input Power \(kW\) \[Battery Inverter ([^\]]+)\]$', 1) AS INTEGER) AS dc_input
    FROM tags
    WHERE regexp_full_match(tag, 'BESS[12] DC Input Power \(kW\) \[Battery Inverter [^\]]+\]')
), ids AS (
    SELECT site_id, regexp_extract(tag, '\[Battery system ([^\]]*)\]', 1) AS eid
    FROM tags
    WHERE regexp_matches(tag, '\[Battery system [^\]]*\]')
), enclosures AS (
    SELECT DISTINCT site_id, eid AS enclosure_id, substr(eid, 1, 3) AS inv_group,
        TRY_CAST(regexp_extract(eid, 'BAT([0-9]+)$', 1) AS INTEGER) AS num
    FROM ids
    WHERE regexp_full_match(eid, '[0-9][AB][0-9]BAT[0-9]+')
), positions AS (
    SELECT site_id, inv_group, enclosure_id,
        row_number() OVER (PARTITION BY site_id, inv_group ORDER BY num, enclosure_id) AS pos,
        count(*) OVER (PARTITION BY site_id, inv_group) AS group_size
    FROM enclosures
), assigned AS (
    SELECT p.site_id, p.inv_group, p.enclosure_id,
        CAST(CASE
            WHEN p.group_size = 6 THEN
                CASE WHEN p.pos <= s.split_6[1] THEN 1 WHEN p.pos <= s.split_6[1] + s.split_6[2] THEN 2 END
            WHEN p.group_size = 4 THEN
                CASE WHEN p.pos <= s.split_4[1] THEN 1 WHEN p.pos <= s.split_4[1] + s.split_4[2] THEN 2 END
            WHEN p.pos <= p.group_size // 2 THEN 1
            ELSE 2
        END AS INTEGER) AS dc_input
    FROM positions p JOIN sites s USING (site_id)
)
SELECT a.site_id, a.enclosure_id, a.inv_group, a.dc_input
FROM assigned a
WHERE a.dc_input IS NULL
   OR NOT EXISTS (
        SELECT 1 FROM channels c
        WHERE c.site_id = a.site_id AND c.inv_group = a.inv_group AND c.dc_input = a.dc_input
   )
