SELECT spider, report_url, listing_key, n.price_date, n.prices, n.price,
    max(h.price_date) FILTER (h.price_date < n.price_date AND h.price <> 0) AS previous_date,
    arg_max(h.price, h.price_date) FILTER (h.price_date < n.price_date AND h.price <> 0) AS previous_price,
    count(*) AS n_dates
FROM newest_price_rows n JOIN final_price_rows h USING (spider, report_url, listing_key)
GROUP BY spider, report_url, listing_key, n.price_date, n.prices, n.price
