SELECT file_id, filename,
    CASE
        WHEN filename ILIKE '%.txt' THEN 'text'
        WHEN filename ILIKE '%.csv' THEN 'csv'
        WHEN filename ILIKE '%.xlsx' OR filename ILIKE '%.xls' THEN 'workbook'
        WHEN filename ILIKE '%.pdf' THEN 'pdf'
        ELSE 'unsupported'
    END AS kind,
    contains(url, '.pdf') OR contains(url, '.txt') AS url_is_document,
    coalesce(octet_length(content), 0) AS n_bytes
FROM downloads
