-- Battery-system ids that fail the enclosure id grammar, with the number of distinct tags naming them.
WITH tags AS (
    SELECT DISTINCT f.site_id, c.tag
    FROM export_columns c JOIN export_files f USING (file_id)
), ids AS (
    SELECT site_id, tag, regexp_extract(tag, '\[Battery system ([^\]]*)\]', 1) AS eid
    FROM tags
    WHERE regexp_matches(tag, '\[Battery system [^\]]*\]')
)
SELECT site_id, eid AS enclosure_id, count(*) AS n_tags
FROM ids
WHERE NOT regexp_full_match(eid, '[0-9][AB][0-9]BAT[0-9]+')
GROUP BY site_id, eid
