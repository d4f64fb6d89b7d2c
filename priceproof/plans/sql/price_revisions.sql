WITH changes AS (
    SELECT *, lag(price) OVER deliveries AS old_price, lag(landed_at) OVER deliveries AS old_landed_at
    FROM normalize_price_rows
    WHERE usable
    WINDOW deliveries AS (PARTITION BY spider, report_url, listing_key, price_date ORDER BY landed_at, row_id)
    QUALIFY prices <> lag(prices) OVER deliveries
)
SELECT row_id, spider, report_url, listing_key, price_date,
    CAST(row_number() OVER deliveries AS INTEGER) AS revision_no, old_price, price AS new_price,
    (epoch_us(landed_at) - epoch_us(old_landed_at)) // 1000000 AS delay_seconds
FROM changes
WINDOW deliveries AS (PARTITION BY spider, report_url, listing_key, price_date ORDER BY landed_at, row_id)
