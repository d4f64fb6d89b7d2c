SELECT * EXCLUDE (run_date) FROM dated_status_rows WHERE run_date = (SELECT max(run_date) FROM run_dates)
