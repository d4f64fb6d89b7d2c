SELECT line_no, sic, spider, assigned AS category, reply_id,
    EXISTS (SELECT 1 FROM category_rules r WHERE assigned IN (r.category, r.abroad_category)) AS is_listed
FROM sourced_series
WHERE unit_by = 'category'
