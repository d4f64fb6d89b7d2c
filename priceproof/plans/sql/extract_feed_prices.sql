SELECT line_no, sic, spider, price_date, prices, row_id
FROM feed_series JOIN newest_price_rows USING (spider, report_url, listing_key)
