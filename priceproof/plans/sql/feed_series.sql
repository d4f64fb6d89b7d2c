-- The ready worklist rows of the sources whose reports arrive tabulated, with the words they look for.
SELECT line_no, sic, spider, url AS report_url,
    list_sort(list_distinct(list_transform(
        regexp_extract_all(extract_spec, '[\pL\pN]+'),
        lambda w: if(lower(w) = 'fzn', 'frozen', lower(w))))) AS words,
    array_to_string(words, ' ') AS listing_key
FROM build_worklist JOIN source_routes USING (spider)
WHERE readiness = 'ready' AND channel = 'rows'
