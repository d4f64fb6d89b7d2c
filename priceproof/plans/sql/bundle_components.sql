WITH RECURSIVE codes AS (
    SELECT index_code AS code, index_calculation, if(contains(specification, 'Bundle '), 'bundle', 'series') AS kind
    FROM index_meta
), terms AS (
    SELECT code AS bundle, unnest(regexp_extract_all(index_calculation, '[A-Z]{2}\d+')) AS component
    FROM codes
    WHERE kind = 'bundle' AND regexp_full_match(' + ' || index_calculation, '( [+-] (\d+(\.\d+)?\*)?[A-Z]{2}\d+)+')
), paths(bundle, component, depth) AS (
    SELECT bundle, component, 1 FROM terms
    UNION
    SELECT p.bundle, t.component, depth + 1
    FROM paths p JOIN terms t ON t.bundle = p.component
    WHERE depth < (SELECT count(DISTINCT bundle) FROM terms)
)
SELECT bundle, component, min(depth) AS depth, coalesce(kind, 'unknown') AS component_kind
FROM paths LEFT JOIN codes ON code = component
GROUP BY ALL
