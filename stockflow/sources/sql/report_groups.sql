SELECT 'sales' AS report, sku, description, batch, NULL::VARCHAR AS sellable, coalesce(sum(qty), 0)::BIGINT AS qty
FROM order_lines WHERE sku IS NOT NULL AND description IS NOT NULL AND batch IS NOT NULL
GROUP BY 2, 3, 4
UNION ALL
SELECT 'inbound', coalesce(i.sku, ''), coalesce(product_name, ''), coalesce(batch, ''), NULL,
       coalesce(sum(qty), 0)::BIGINT
FROM inbound_lines i LEFT JOIN products p ON p.sku = coalesce(i.sku, '')
GROUP BY 2, 3, 4
UNION ALL
SELECT 'returns', sku, coalesce(description, ''), coalesce(batch, ''), sellable, coalesce(sum(qty), 0)::BIGINT
FROM dated_return_lines WHERE restocked AND sku IS NOT NULL
GROUP BY 2, 3, 4, 5
