-- The rows of the status report for every run date.
WITH combined AS (
    SELECT *, price_date = end_date OR price_date_raw = end_date_raw AS same_date
    FROM (SELECT * FROM load_watchlist JOIN run_dates ON true)
    FULL JOIN (SELECT * EXCLUDE (spider) FROM validate_replies) USING (run_date, sic)
    LEFT JOIN (SELECT sic, last_index_price, specification FROM build_catalog) USING (sic)
)
SELECT run_date, sic, spider, end_date, last_index_price, price_date, price AS most_recent_price, price_frequency,
    CASE
        WHEN contains(specification, 'Bundle') THEN 'Bundle'
        WHEN price = 0 OR price = last_index_price AND same_date THEN 'All Good'
        WHEN reply_id IS NULL THEN 'Nothing Extracted'
        WHEN price = last_index_price THEN 'Needs Attention: Same Price, Different Dates'
        WHEN same_date THEN 'Needs Attention: Different Price, Same Dates'
        ELSE 'Needs Attention: Different Price, Different Dates'
    END AS status,
    specification,
    CASE status
        WHEN 'Nothing Extracted' THEN 0
        WHEN 'All Good' THEN 1
        WHEN 'Bundle' THEN 2
        WHEN 'Needs Attention: Same Price, Different Dates' THEN 3
        WHEN 'Needs Attention: Different Price, Same Dates' THEN 4
        ELSE 5
    END AS priority
FROM combined
