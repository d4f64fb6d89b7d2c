WITH RECURSIVE links AS (
    SELECT DISTINCT index_details_id.index_code AS sic, lower(scrape_details_id.description) AS product
    FROM scrape_matchings
    WHERE sic IS NOT NULL AND product <> ''
), reached(sic, other) AS (
    SELECT sic, sic FROM links
    UNION
    SELECT r.sic, b.sic FROM reached r JOIN links a ON a.sic = r.other JOIN links b USING (product)
)
SELECT sic, min(other) AS group_sic, count(*) AS group_size FROM reached GROUP BY sic
