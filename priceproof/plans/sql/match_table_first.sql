WITH products AS (
    SELECT DISTINCT n.spider, n.report_url, listing_key AS product,
        list_sort(list_distinct(list_transform(
            regexp_extract_all(table_name, '[\pL\pN]+'),
            lambda w: if(lower(w) = 'fzn', 'frozen', lower(w))))) AS table_words
    FROM normalize_price_rows n JOIN price_rows USING (row_id)
    WHERE usable
), in_table AS (
    SELECT line_no, product, array_to_string(table_words, ' ') AS table_key,
        len(list_intersect(words, string_split(product, ' '))) - len(table_words) AS n_shared,
        len(list_distinct(words || string_split(product, ' '))) - len(table_words) AS n_either,
        if(n_either = 0, 0, n_shared / n_either) AS score
    FROM feed_series JOIN products USING (spider, report_url)
    WHERE len(table_words) > 0 AND list_has_all(words, table_words)
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY len(table_words) DESC, table_key, score DESC, product) = 1
)
SELECT line_no, sic, table_key, if(score >= 0.5, product, NULL) AS listing_key,
    if(score >= 0.5, score, NULL) AS similarity
FROM feed_series LEFT JOIN in_table USING (line_no)
