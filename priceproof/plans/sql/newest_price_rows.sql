-- The final row of each listing's newest date.
SELECT * FROM final_price_rows
QUALIFY price_date = max(price_date) OVER (PARTITION BY spider, report_url, listing_key)
