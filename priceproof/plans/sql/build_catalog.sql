SELECT line_no, sic, spider, end_date, price_frequency, specification, last_index_price,
    index_price_end_date, price_update_url, index_provider_code, extract_spec
FROM load_watchlist JOIN load_index_metadata USING (sic) LEFT JOIN latest_scrape_spec USING (sic)
