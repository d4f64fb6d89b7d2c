SELECT line_no, sic, end_date, last_index_price,
    max(price_date) FILTER (price <> 0 AND price_date <= end_date) AS published_date,
    arg_max(price, price_date) FILTER (price <> 0 AND price_date <= end_date) AS published_price,
    abs(published_price - last_index_price) < 1e-6 AS agrees,
    count(*) FILTER (price <> 0 AND price_date > end_date) AS n_missed
FROM feed_series
JOIN final_price_rows USING (spider, report_url, listing_key)
JOIN build_catalog USING (line_no, sic)
WHERE end_date IS NOT NULL
GROUP BY line_no, sic, end_date, last_index_price
