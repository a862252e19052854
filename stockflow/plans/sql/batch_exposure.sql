SELECT sku, batch_title AS batch, count(DISTINCT request_key) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS recipients,
       count(DISTINCT request_key) FILTER (coalesce(trim(email, ' '), '') = '') AS unreachable_orders,
       count(DISTINCT country) AS countries
FROM batch_lines LEFT JOIN current_orders USING (request_key)
WHERE sku IS NOT NULL AND batch_title IS NOT NULL
GROUP BY 1, 2
