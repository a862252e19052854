SELECT coalesce(product_name, sku) AS product, batch, min(best_before) AS best_before
FROM dated_inbound_lines LEFT JOIN products USING (sku)
WHERE sku IS NOT NULL AND batch IS NOT NULL AND best_before IS NOT NULL
GROUP BY 1, 2
