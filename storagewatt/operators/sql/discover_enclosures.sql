-- Well-formed enclosure ids from the first '[Battery system X]' of each tag.
WITH tags AS (
    SELECT DISTINCT f.site_id, c.tag
    FROM export_columns c JOIN export_files f USING (file_id)
), ids AS (
    SELECT site_id, regexp_extract(tag, '\[Battery system ([^\]]*)\]', 1) AS eid
    FROM tags
    WHERE regexp_matches(tag, '\[Battery system [^\]]*\]')
)
SELECT DISTINCT
    site_id,
    eid AS enclosure_id,
    substr(eid, 1, 3) AS inv_group,
    TRY_CAST(regexp_extract(eid, 'BAT([0-9]+)$', 1) AS INTEGER) AS num
FROM ids
WHERE regexp_full_match(eid, '[0-9][AB][0-9]BAT[0-9]+')
