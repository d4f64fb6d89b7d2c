-- The most recently received item of each spider and series.
SELECT * FROM validate_replies
QUALIFY row_number() OVER (PARTITION BY spider, sic ORDER BY replied_at DESC, reply_id DESC, item_ix DESC) = 1
