WITH numbers AS (
    SELECT row_id, spider, report_url, landed_at, table_name, product, frequency, report_date,
        TRY_CAST(regexp_extract(
            translate(COLUMNS('_third|high|low|wtd_avg'), '$,', ''),
            '^[\s\pZ]*(-?\d+(\.\d+)?)[\s\pZ]*$', 1) AS DOUBLE)
    FROM (SELECT DISTINCT * FROM price_rows)
)
SELECT row_id, spider, report_url, landed_at,
    coalesce(array_to_string(list_sort(list_distinct(list_transform(
        regexp_extract_all(concat_ws(' ', table_name, product, frequency), '[\pL\pN]+'),
        lambda w: if(lower(w) = 'fzn', 'frozen', lower(w))))), ' '), '') AS listing_key,
    parsed AS price_date,
    CASE
        WHEN top_third + bottom_third IS NOT NULL THEN 'thirds'
        WHEN mostly_high + mostly_low IS NOT NULL THEN 'mostly'
        WHEN high + low IS NOT NULL THEN 'high_low'
        WHEN wtd_avg IS NOT NULL THEN 'average'
        ELSE 'none'
    END AS basis,
    CASE basis
        WHEN 'thirds' THEN [top_third, bottom_third]
        WHEN 'mostly' THEN [mostly_high, mostly_low]
        WHEN 'high_low' THEN [high, low]
        ELSE [coalesce(wtd_avg, 0)]
    END AS prices,
    (prices[1] + prices[-1]) / 2 AS price,
    coalesce(regexp_matches(product, '[\pL\pN]'), false) AND parsed IS NOT NULL AS usable
FROM numbers LEFT JOIN date_readings ON date_text = report_date
