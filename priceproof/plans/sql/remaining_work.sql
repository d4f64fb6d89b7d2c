WITH marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM validate_replies i
        WHERE i.sic = w.sic AND i.spider = w.spider AND run_date = (SELECT max(run_date) FROM run_dates)
    ) AS is_pending
    FROM build_worklist w
    WHERE readiness = 'ready'
)
SELECT spider, work_key, count(*) AS n_series, count(*) FILTER (is_pending) AS n_pending,
    list_sort(list(DISTINCT sic) FILTER (is_pending)) AS pending
FROM marked
GROUP BY spider, work_key
HAVING n_pending > 0
