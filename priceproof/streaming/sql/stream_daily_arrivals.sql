SELECT spider, landed_day, count(*) AS n_rows, count(*) - count(price_date) AS n_undated,
    count(*) FILTER (landed_day - price_date > 1) AS n_late
FROM (SELECT *, CAST(make_timestamp(epoch_us(landed_at)) AS DATE) AS landed_day FROM normalize_price_rows)
GROUP BY spider, landed_day
