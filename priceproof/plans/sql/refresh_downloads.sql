SELECT spider, url, filename, file_id, fetched_at, sha256(content) AS sha256
FROM downloads
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY spider, url)
    AND file_id = max(file_id) OVER (PARTITION BY spider, url, fetched_at, filename)
