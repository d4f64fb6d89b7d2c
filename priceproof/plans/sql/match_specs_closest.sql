WITH scored AS (
    SELECT line_no, p.listing_key,
        len(list_intersect(s.words, p.words)) / len(list_distinct(s.words || p.words)) AS similarity
    FROM feed_series s JOIN listed_products p USING (spider, report_url)
    WHERE list_contains(s.words, 'frozen') = list_contains(p.words, 'frozen')
        AND list_contains(s.words, 'daily') = list_contains(p.words, 'daily')
        AND list_contains(s.words, 'weekly') = list_contains(p.words, 'weekly')
        AND similarity >= 7e-1
    QUALIFY similarity = max(similarity) OVER (PARTITION BY line_no)
)
SELECT line_no, sic, min(scored.listing_key) AS listing_key, max(similarity) AS similarity, count(similarity) AS n_tied
FROM feed_series LEFT JOIN scored USING (line_no)
GROUP BY line_no, sic
