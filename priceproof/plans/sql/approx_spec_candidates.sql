SELECT line_no, p.spider, p.report_url, p.listing_key, sic,
    len(list_intersect(s.words, p.words)) / len(list_distinct(s.words || p.words)) AS similarity
FROM (SELECT * FROM feed_series ANTI JOIN extract_feed_prices USING (line_no)) s
JOIN listed_products p ON list_has_any(s.words, p.words)
WHERE similarity >= 8e-1
