WITH stripped AS (
    SELECT line_no, end_date AS date_text,
        nullif(regexp_replace(
            COLUMNS(['sic', 'spider', 'end_date', 'price_frequency']),
            '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '')
    FROM watchlist
)
SELECT line_no, sic, lower(spider) AS spider, end_date AS end_date_raw, parsed AS end_date, price_frequency
FROM stripped LEFT JOIN date_readings USING (date_text)
WHERE sic IS NOT NULL
