-- The catalog without bundles, with each row's source and the model's assignment.
SELECT *
FROM build_catalog
LEFT JOIN source_routes USING (spider)
LEFT JOIN model_assignments USING (unit_by, spider, sic)
WHERE specification IS NULL OR NOT contains(specification, 'Bundle ')
