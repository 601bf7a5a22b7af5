-- Every tag per site with its role and the files carrying it.
WITH tags AS (
    SELECT DISTINCT f.site_id, c.file_id, c.tag, f.received_at
    FROM export_columns c JOIN export_files f USING (file_id)
)
SELECT
    site_id,
    tag,
    CASE
        WHEN regexp_full_match(tag, 'BESS[12] DC Input Power \(kW\) \[Battery Inverter [^\]]+\]') THEN 'power'
        WHEN regexp_full_match(regexp_extract(tag, '\[Battery system ([^\]]*)\]', 1), '[0-9][AB][0-9]BAT[0-9]+')
            AND regexp_matches(tag, '\[Battery system [^\]]*\]') THEN 'enclosure'
        ELSE 'other'
    END AS kind,
    count(*) AS n_files,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM tags
GROUP BY site_id, tag
