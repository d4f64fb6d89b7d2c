SELECT line_no, sic, spider, work_key, reply_id IS NOT NULL AS answered, prices, price_date_raw
FROM build_worklist LEFT JOIN recorded_items USING (spider, sic)
WHERE readiness = 'ready'
