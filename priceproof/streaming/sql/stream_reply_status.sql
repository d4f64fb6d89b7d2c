WITH latest AS (
    SELECT * FROM validate_replies
    QUALIFY row_number() OVER (PARTITION BY sic ORDER BY replied_at DESC, reply_id DESC, item_ix DESC) = 1
), combined AS (
    SELECT *, price_date = end_date OR price_date_raw = end_date_raw AS same_date
    FROM load_watchlist JOIN load_index_metadata USING (sic) LEFT JOIN latest USING (sic)
)
SELECT line_no, sic, reply_id, price_date, price AS most_recent_price,
    CASE
        WHEN contains(specification, 'Bundle') THEN 'Bundle'
        WHEN price = 0 OR price = last_index_price AND same_date THEN 'All Good'
        WHEN reply_id IS NULL THEN 'Nothing Extracted'
        WHEN price = last_index_price THEN 'Needs Attention: Same Price, Different Dates'
        WHEN same_date THEN 'Needs Attention: Different Price, Same Dates'
        ELSE 'Needs Attention: Different Price, Different Dates'
    END AS status
FROM combined
