WITH ranked AS (
    SELECT index_details_id.index_code AS sic, matching_id, scrape_details_id.description AS description,
        count(*) OVER (PARTITION BY sic) AS n_matchings
    FROM scrape_matchings
    WHERE sic IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sic ORDER BY description IS NULL, chain_index DESC NULLS FIRST, matching_id DESC) = 1
)
SELECT sic, if(description IS NULL, NULL, matching_id) AS matching_id,
    if(contains(description, chr(9)), array_to_string(string_split(description, chr(9))[2:], '-'), NULL)
        AS extract_spec,
    n_matchings
FROM ranked
