WITH series AS (
    SELECT line_no, sic, list_transform(regexp_extract_all(extract_spec, '[\pL\pN]+'), lambda w: lower(w)) AS words
    FROM sourced_series
    WHERE unit_by = 'category'
), rules AS (
    SELECT *, list_transform(regexp_extract_all(keyword, '[\pL\pN]+'), lambda w: lower(w)) AS sought
    FROM category_rules
), decided AS (
    SELECT line_no, sic, min(rule_no) FILTER (category IS NOT NULL) AS rule_no,
        count(rule_no) FILTER (category IS NULL) > 0 AS is_abroad
    FROM series LEFT JOIN rules ON len(sought) > 0
        AND contains(' ' || array_to_string(words, ' ') || ' ', ' ' || array_to_string(sought, ' ') || ' ')
    GROUP BY line_no, sic
)
SELECT line_no, sic, coalesce(if(is_abroad, abroad_category, NULL), category) AS category, rule_no, is_abroad
FROM decided LEFT JOIN rules USING (rule_no)
