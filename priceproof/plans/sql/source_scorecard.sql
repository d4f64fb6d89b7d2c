SELECT ['frequency', 'source', 'total'][1 + grouping(spider) + grouping(price_frequency)] AS grain,
    spider, price_frequency, count(*) AS n_rows,
    count(*) FILTER (status LIKE 'Needs Attention%') AS n_attention,
    count(*) FILTER (status = 'All Good') AS n_good,
    count(*) FILTER (status = 'Nothing Extracted') AS n_nothing,
    count(*) FILTER (status = 'Bundle') AS n_bundle,
    CAST(max(price_date - end_date) AS INTEGER) AS max_days_behind
FROM (SELECT * REPLACE (lower(price_frequency) AS price_frequency) FROM status_report)
GROUP BY ROLLUP (spider, price_frequency)
