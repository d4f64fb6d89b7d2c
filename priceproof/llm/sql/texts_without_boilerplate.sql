WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)),
rated AS (SELECT content, content <> '' AND count(DISTINCT source) >= 10 AS is_boilerplate FROM lines GROUP BY content),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS text,
        count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed
    FROM lines JOIN rated USING (content)
    GROUP BY doc_id)
SELECT doc_id, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM split LEFT JOIN cleaned USING (doc_id)
