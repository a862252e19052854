SELECT response_id, request_key, pos, entry ->> 'Id' AS report_id, entry ->> 'Created' AS created
FROM feed_entries WHERE endpoint = 'reports'
