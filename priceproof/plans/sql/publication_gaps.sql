WITH issues AS (
    SELECT DISTINCT spider, report_url, parsed AS day
    FROM price_rows JOIN date_readings ON date_text = report_date
    WHERE regexp_full_match(lower(frequency), '[\s\pZ]*daily[\s\pZ]*') AND isodow(parsed) <= 5
), calendar AS (
    SELECT spider, report_url,
        CAST(unnest(generate_series(min(day), (SELECT max(day) FROM issues), INTERVAL 1 DAY)) AS DATE) AS day
    FROM issues
    GROUP BY spider, report_url
), due AS (
    SELECT c.*, i.day IS NULL AS is_missing,
        count(i.day) OVER (PARTITION BY spider, report_url ORDER BY c.day) AS issues_so_far
    FROM calendar c LEFT JOIN issues i USING (spider, report_url, day)
    WHERE isodow(c.day) <= 5
)
SELECT spider, report_url, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS n_weekdays,
    max(day) = (SELECT max(day) FROM issues) AS is_open
FROM due
WHERE is_missing
GROUP BY spider, report_url, issues_so_far
