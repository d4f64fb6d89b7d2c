WITH spiders AS (
    SELECT spider, count(*) AS n_series FROM build_catalog WHERE spider IS NOT NULL GROUP BY spider
)
SELECT s.spider, n_series, r.spider AS route, coalesce(r.spider = s.spider, false) AS is_exact,
    list_filter(steps, lambda step, position: list_position(steps, step) = position) AS route_steps
FROM spiders s LEFT JOIN source_routes r ON contains(r.spider, s.spider)
QUALIFY row_number() OVER (
    PARTITION BY s.spider ORDER BY (is_exact AND channel = 'mail' AND unit_by = 'all') DESC, route_ord) = 1
