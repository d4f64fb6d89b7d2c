SELECT c.capture_id, c.spider, fetched_at, count(reply_id) AS n_replies, min(replied_at) AS first_reply_at
FROM page_captures c
LEFT JOIN model_replies r ON r.capture_id = c.capture_id AND task = 'prices'
    AND replied_at BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTE
GROUP BY ALL
