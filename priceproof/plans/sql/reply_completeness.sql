WITH lists AS (
    SELECT reply_id, task, entries IS NOT NULL AS readable, coalesce(asked, []) AS wanted,
        coalesce(list_transform(entries, lambda e: if(json_type(e, '$.sic') = 'VARCHAR', e ->> '$.sic', NULL)), [])
            AS returned
    FROM reply_lists
    WHERE task IN ('prices', 'category', 'filename')
)
SELECT reply_id, task, readable, CAST(len(wanted) AS INTEGER) AS n_asked, CAST(len(returned) AS INTEGER) AS n_returned,
    list_sort(list_filter(list_distinct(wanted), lambda s: NOT list_contains(returned, s))) AS missing,
    list_sort(list_filter(list_distinct(returned), lambda s: NOT list_contains(wanted, s))) AS unexpected,
    readable AND missing = [] AND unexpected = [] AND n_asked = n_returned AS complete
FROM lists
