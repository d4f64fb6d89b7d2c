WITH paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY spider ORDER BY fetched_at) + INTERVAL 10 MINUTE
        AS after_pause
    FROM page_captures
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY spider ORDER BY fetched_at) AS session_no FROM paused
)
SELECT spider, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_captures,
    count(*) FILTER (coalesce(html, '') = '') AS n_empty
FROM numbered
GROUP BY spider, session_no
