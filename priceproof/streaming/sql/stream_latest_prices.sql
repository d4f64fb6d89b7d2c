SELECT spider, report_url, listing_key, price_date, prices, row_id FROM newest_price_rows
