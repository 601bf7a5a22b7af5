-- Numeric order of enclosures within each site's inverter group, and the group size.
WITH tags AS (
    SELECT DISTINCT f.site_id, c.tag
    FROM export_columns c JOIN export_files f USING (file_id)
), ids AS (
    SELECT site_id, regexp_extract(tag, '\[Battery system ([^\]]*)\]', 1) AS eid
    FROM tags
    WHERE regexp_matches(tag, '\[Battery system [^\]]*\]')
), enclosures AS (
    SELECT DISTINCT site_id, eid AS enclosure_id, substr(eid, 1, 3) AS inv_group,
        TRY_CAST(regexp_extract(eid, 'BAT([0-9]+)$', 1) AS INTEGER) AS num
    FROM ids
    WHERE regexp_full_match(eid, '[0-9][AB][0-9]BAT[0-9]+')
)
SELECT
    site_id, inv_group, enclosure_id, num,
    CAST(row_number() OVER (PARTITION BY site_id, inv_group ORDER BY num, enclosure_id) AS INTEGER) AS pos,
    CAST(count(*) OVER (PARTITION BY site_id, inv_group) AS INTEGER) AS group_size
FROM enclosures
