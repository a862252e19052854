WITH responses AS (
    SELECT 'order_pages' AS source, run_id AS source_id, page::VARCHAR AS request_key, status, body, 'ARRAY' AS shape
    FROM order_pages
    UNION ALL SELECT 'order_docs', response_id, request_key, status, body, 'OBJECT' FROM order_docs
    UNION ALL SELECT 'order_batches', response_id, request_key, status, body, 'OBJECT' FROM order_batches
    UNION ALL SELECT 'feed_responses', response_id, request_key, status, body, 'ARRAY' FROM feed_responses
)
SELECT source, source_id, request_key, status,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json(body)::VARCHAR IN ('null', '[]', '{}') THEN 'empty'
            WHEN json_type(body) <> shape THEN 'malformed' END AS reason
FROM responses WHERE reason IS NOT NULL
