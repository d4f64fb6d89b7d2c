-- The last delivered usable row of each listing and date.
SELECT * FROM normalize_price_rows
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY spider, report_url, listing_key, price_date ORDER BY landed_at DESC, row_id DESC) = 1
