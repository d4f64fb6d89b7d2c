SELECT run_date, sic, spider, price_date, most_recent_price, status, priority FROM dated_status_rows
