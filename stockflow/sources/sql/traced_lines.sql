SELECT request_key, pos, o.* EXCLUDE (request_key), sku, quantity, batch_title, batch_bestbeforedate, product_name
FROM current_orders o JOIN batch_lines USING (request_key) JOIN products USING (sku)
