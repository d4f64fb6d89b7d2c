WITH flagged AS (
    SELECT sic AS component, max(priority) AS priority
    FROM status_report
    WHERE status LIKE 'Needs Attention%'
    GROUP BY sic
)
SELECT bundle, count(*) OVER (PARTITION BY bundle) AS n_flagged, component AS worst_component, priority, depth
FROM bundle_components JOIN flagged USING (component)
WHERE component_kind = 'series'
QUALIFY row_number() OVER (PARTITION BY bundle ORDER BY priority DESC, depth, component) = 1
