SELECT index_code AS sic, index_provider_id.name AS provider,
    specification || ', ' || delivery_point AS specification, price_update_url, last_index_price,
    date_text AS index_price_end_date, parsed AS stored_date, index_calculation, index_provider_code, delivery_point
FROM index_meta m
LEFT JOIN date_readings ON date_text = string_split(m.index_price_end_date, 'T')[1]
