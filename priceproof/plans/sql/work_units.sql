SELECT spider, work_key, url, CAST(row_number() OVER visits AS INTEGER) AS pass_no, count(*) AS n_series,
    CAST(sum(count(*)) OVER (PARTITION BY spider) - sum(count(*)) OVER visits AS BIGINT) AS n_left,
    list(sic ORDER BY line_no) AS sics
FROM build_worklist
WHERE readiness = 'ready'
GROUP BY spider, work_key, url
WINDOW visits AS (PARTITION BY spider ORDER BY min(line_no))
