WITH runs AS (
    SELECT *, price_date = max(price_date) OVER (PARTITION BY spider, report_url, listing_key) AS is_newest,
        row_number() OVER (PARTITION BY spider, report_url, listing_key ORDER BY price_date)
            - row_number() OVER (PARTITION BY spider, report_url, listing_key, price ORDER BY price_date) AS run
    FROM final_price_rows
)
SELECT spider, report_url, listing_key, min(price_date) AS first_date, max(price_date) AS last_date,
    count(*) AS n_dates, price, bool_or(is_newest) AS is_current
FROM runs
WHERE price <> 0
GROUP BY spider, report_url, listing_key, price, run
HAVING n_dates >= 5
