SELECT reply_id, item_ix, spider, replied_at, CAST(make_timestamp(epoch_us(replied_at)) AS DATE) AS run_date,
    sic, prices, CASE len(prices) WHEN 1 THEN prices[1] WHEN 2 THEN (prices[1] + prices[2]) / 2 END AS price,
    price_date_raw, parsed AS price_date
FROM valid_reply_items LEFT JOIN date_readings ON date_text = price_date_raw
