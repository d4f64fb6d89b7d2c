SELECT date_text, parsed, count(*) AS n_rows
FROM (SELECT end_date AS date_text FROM watchlist UNION ALL SELECT report_date FROM price_rows)
JOIN date_readings USING (date_text)
GROUP BY ALL
