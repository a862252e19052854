SELECT request_key, pos, sku, quantity, batch_title, batch_bestbeforedate, coalesce(product_name, '') AS product_name
FROM batch_lines LEFT JOIN products USING (sku)
