WITH trimmed AS (
    SELECT DISTINCT row_id, spider, report_url, report_date, year(landed_at::TIMESTAMPTZ AT TIME ZONE 'UTC') AS landed_in,
        regexp_replace(report_date, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS written
    FROM price_rows
), plain AS (
    SELECT *, regexp_replace(
        regexp_replace(written, '(?i)^((mon|fri|sun)(day)?|tue(sday)?|wed(nesday)?|thu(rsday)?|sat(urday)?)\b,?[\s\pZ]*', ''),
        '(?i)\b(\d\d?)(st|nd|rd|th)\b', '\1', 'g') AS t
    FROM trimmed
), readings AS (
    SELECT *,
        if(regexp_full_match(t, '\d\d?[/.-]\d\d?[/.-]\d{4}'), translate(t, '.-', '//'), NULL) AS numbers,
        try_strptime(numbers, '%m/%d/%Y')::DATE AS by_month,
        try_strptime(numbers, '%d/%m/%Y')::DATE AS by_day,
        try_strptime(if(regexp_full_match(t, '[A-Za-z]+ \d\d?|\d\d? [A-Za-z]+'), t || ' ' || landed_in, NULL),
            ['%b %d %Y', '%B %d %Y', '%d %b %Y', '%d %B %Y'])::DATE AS completed,
        CASE
            WHEN regexp_full_match(t, '(?s)\d{4}-\d\d?-\d\d?([T ].*)?')
                THEN try_strptime(regexp_extract(t, '^[\d-]+'), '%Y-%m-%d')
            WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?|([A-Za-z]+ \d\d?, |\d\d? [A-Za-z]+ |\d\d?-[A-Za-z]+-)\d{4}')
                THEN try_strptime(t,
                    ['%Y/%m/%d', '%b %d, %Y', '%B %d, %Y', '%d %b %Y', '%d %B %Y', '%d-%b-%Y', '%d-%B-%Y'])
        END::DATE AS spelt
    FROM plain
), voted AS (
    SELECT *, count(by_month) OVER report - count(by_day) OVER report AS margin
    FROM readings WINDOW report AS (PARTITION BY spider, report_url)
)
SELECT row_id, spider, report_url, report_date,
    ['day_first', 'undecided', 'month_first'][sign(margin) + 2] AS date_order,
    coalesce(spelt, completed, if(margin < 0, by_day, by_month), by_month, by_day) AS price_date,
    completed IS NOT NULL OR coalesce(margin = 0 AND by_month <> by_day, false) AS is_guess
FROM voted
