-- The items of the price replies in which every item follows the schema.
WITH items AS (
    SELECT reply_id, spider, replied_at, unnest(json_extract(object, '$.items[*]')) AS item,
        generate_subscripts(json_extract(object, '$.items[*]'), 1) - 1 AS item_ix
    FROM reply_lists
    WHERE task = 'prices'
), checked AS (
    SELECT *, coalesce(
        json_type(item, '$.sic') = 'VARCHAR'
        AND json_type(item, '$.price_date') = 'VARCHAR'
        AND json_type(item, '$.most_recent_price') = 'ARRAY'
        AND len(list_filter(json_extract(item, '$.most_recent_price[*]'), lambda p:
            json_type(p) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND NOT regexp_full_match(CAST(p AS VARCHAR), '"-?\d+(\.\d+)?"'))) = 0,
        false) AS is_valid
    FROM items
)
SELECT reply_id, CAST(item_ix AS INTEGER) AS item_ix, spider, replied_at, item ->> '$.sic' AS sic,
    TRY_CAST(item ->> '$.most_recent_price[*]' AS DOUBLE[]) AS prices, item ->> '$.price_date' AS price_date_raw
FROM checked
QUALIFY bool_and(is_valid) OVER (PARTITION BY reply_id)
