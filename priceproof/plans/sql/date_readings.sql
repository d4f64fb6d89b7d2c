-- Every text that is used as a date, with the date that it spells.
WITH texts AS (
    SELECT end_date AS date_text FROM watchlist
    UNION SELECT report_date FROM price_rows
    UNION SELECT split_part(index_price_end_date, 'T', 1) FROM index_meta
    UNION SELECT price_date_raw FROM valid_reply_items
), stripped AS (
    SELECT date_text, regexp_replace(date_text, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS t FROM texts
)
SELECT date_text, CAST(CASE
    WHEN regexp_full_match(t, '(?s)\d{4}-\d\d?-\d\d?([T ].*)?')
        THEN try_strptime(regexp_extract(t, '^[\d-]+'), '%Y-%m-%d')
    WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_strptime(t, '%Y/%m/%d')
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
    WHEN regexp_full_match(t, '[A-Za-z]+ \d\d?, \d{4}') THEN try_strptime(t, ['%b %d, %Y', '%B %d, %Y'])
    WHEN regexp_full_match(t, '\d\d? [A-Za-z]+ \d{4}') THEN try_strptime(t, ['%d %b %Y', '%d %B %Y'])
    WHEN regexp_full_match(t, '\d\d?-[A-Za-z]+-\d{4}') THEN try_strptime(t, ['%d-%b-%Y', '%d-%B-%Y'])
END AS DATE) AS parsed
FROM stripped
