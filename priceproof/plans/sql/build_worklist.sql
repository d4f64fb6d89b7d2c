SELECT line_no, sic, spider, extract_spec,
    CASE unit_by
        WHEN 'url' THEN price_update_url
        WHEN 'code' THEN replace(index_provider_code, 'Comcode: ', '')
        WHEN 'all' THEN 'all'
        ELSE assigned
    END AS work_key,
    CASE
        WHEN unit_by = 'url' THEN work_key
        WHEN unit_by IN ('code', 'category') THEN base_url || work_key
        ELSE base_url
    END AS url,
    CASE WHEN unit_by IS NULL THEN 'no_source' WHEN work_key IS NULL THEN 'no_key' ELSE 'ready' END AS readiness
FROM sourced_series
