SELECT line_no, sic, r.price_date AS rule_date, (r.prices[1] + r.prices[-1]) / 2 AS rule_price,
    m.price_date AS model_date, m.price AS model_price,
    CASE
        WHEN row_id IS NULL THEN if(reply_id IS NULL, 'neither', 'model_only')
        WHEN reply_id IS NULL THEN 'rule_only'
        WHEN model_date IS NULL OR model_date <> rule_date THEN 'date_differs'
        WHEN model_price IS NULL OR abs(model_price - rule_price) >= 1e-6 THEN 'price_differs'
        ELSE 'agree'
    END AS verdict
FROM feed_series
LEFT JOIN extract_feed_prices r USING (line_no, sic, spider)
LEFT JOIN recorded_items m USING (spider, sic)
