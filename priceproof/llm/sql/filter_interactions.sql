-- What each of five filters removes from each language, in every order of the filters.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 100 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1 THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS is_left
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (is_left AND NOT fails) AS kept,
           count(*) FILTER (is_left AND fails) AS removed,
           count(*) FILTER (fails AND NOT is_left) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (is_left AND fails AND is_good) AS good_lost,
           count(*) FILTER (is_left AND fails AND is_toxic) AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley
FROM counted
