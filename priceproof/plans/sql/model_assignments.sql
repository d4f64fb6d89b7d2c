-- The latest category or file name that the model chose for each spider and series.
WITH entries AS (
    SELECT task, spider, replied_at, reply_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM reply_lists
    WHERE task IN ('category', 'filename')
)
SELECT if(task = 'category', 'category', 'file') AS unit_by, spider, entry ->> '$.sic' AS sic,
    entry ->> ('$.' || task) AS assigned, reply_id
FROM entries
WHERE json_type(entry, '$.sic') = 'VARCHAR' AND json_type(entry, '$.' || task) = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY task, spider, sic ORDER BY replied_at DESC, reply_id DESC, position DESC) = 1
