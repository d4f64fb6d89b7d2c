WITH watched AS (
    SELECT sic, count(*) AS lines, count(DISTINCT spider) AS spiders FROM load_watchlist GROUP BY sic
)
SELECT sic, coalesce(lines, 0) AS n_lines, coalesce(spiders, 0) AS n_spiders,
    coalesce(s.n_matchings, 0) AS n_matchings,
    CASE
        WHEN m.sic IS NULL THEN 'no_metadata'
        WHEN lines IS NULL THEN 'not_watched'
        WHEN lines > 1 THEN 'repeated_line'
        WHEN contains(specification, 'Bundle ') THEN 'bundle'
        WHEN s.sic IS NULL THEN 'no_matching'
        WHEN extract_spec IS NULL THEN 'no_extract_spec'
        WHEN specification IS NULL THEN 'no_specification'
        WHEN last_index_price IS NULL THEN 'no_stored_price'
        ELSE 'ok'
    END AS finding
FROM watched FULL JOIN load_index_metadata m USING (sic) FULL JOIN latest_scrape_spec s USING (sic)
