WITH daily AS (
    SELECT sic, run_date, arg_max(status, priority) AS status
    FROM dated_status_rows
    WHERE sic IN (SELECT sic FROM load_watchlist)
    GROUP BY sic, run_date
), compared AS (
    SELECT sic, run_date, lag(run_date) OVER by_date AS previous_run_date,
        lag(status) OVER by_date AS previous_status, status
    FROM daily
    WINDOW by_date AS (PARTITION BY sic ORDER BY run_date)
)
SELECT *, CASE
    WHEN status LIKE 'Needs Attention%' AND previous_status NOT LIKE 'Needs Attention%' THEN 'raised'
    WHEN previous_status LIKE 'Needs Attention%' AND status = 'All Good' THEN 'cleared'
    WHEN status = 'Nothing Extracted' THEN 'lost'
    ELSE 'other'
END AS movement
FROM compared
WHERE status <> previous_status
