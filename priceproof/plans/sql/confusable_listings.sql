WITH pairs AS (
    SELECT spider, report_url, a.listing_key AS key_a, b.listing_key AS key_b,
        list_filter(a.words, lambda w: NOT list_contains(b.words, w)) AS extra_a,
        list_filter(b.words, lambda w: NOT list_contains(a.words, w)) AS extra_b
    FROM listed_products a JOIN listed_products b USING (spider, report_url)
    WHERE key_a < key_b
)
SELECT spider, report_url, key_a, key_b, extra_a[1] AS only_a, extra_b[1] AS only_b
FROM pairs
WHERE len(extra_a) <= 1 AND len(extra_b) <= 1
