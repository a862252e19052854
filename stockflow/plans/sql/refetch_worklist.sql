WITH attempts AS (
    SELECT request_key AS order_id, 'order' AS document, response_id, status, fetched_at, usable FROM decoded_orders
    UNION ALL SELECT request_key, 'batches', response_id, status, fetched_at, usable FROM decoded_batches
)
SELECT order_id, document, count(response_id) AS attempts, arg_max_null(status, response_id) AS last_status,
       arg_max(fetched_at, response_id) AS last_fetched_at
FROM (SELECT DISTINCT order_id, unnest(['order', 'batches']) AS document FROM page_entries WHERE order_id IS NOT NULL)
LEFT JOIN attempts USING (order_id, document)
GROUP BY 1, 2 HAVING count(*) FILTER (usable) = 0
