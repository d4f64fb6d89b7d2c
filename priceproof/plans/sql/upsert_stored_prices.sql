WITH offers AS (
    SELECT sic, price, price_date
    FROM validate_replies
    WHERE sic IN (SELECT sic FROM load_watchlist) AND price <> 0 AND price_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sic ORDER BY price_date DESC, replied_at DESC, reply_id DESC, item_ix DESC) = 1
), met AS (
    SELECT *, m.sic IS NULL AS is_new, o.sic IS NOT NULL AND (stored_date > price_date) IS NOT TRUE AS wins
    FROM load_index_metadata m FULL JOIN offers o USING (sic)
)
SELECT sic, if(wins, met.price, last_index_price) AS price, if(wins, met.price_date, stored_date) AS price_date,
    CASE
        WHEN is_new THEN 'inserted'
        WHEN wins AND (met.price IS DISTINCT FROM last_index_price OR met.price_date IS DISTINCT FROM stored_date)
            THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM met
