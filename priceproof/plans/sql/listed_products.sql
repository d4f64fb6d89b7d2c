-- The distinct listings, with their words.
SELECT DISTINCT spider, report_url, listing_key, string_split(listing_key, ' ') AS words
FROM normalize_price_rows
WHERE usable
