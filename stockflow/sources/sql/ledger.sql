SELECT movement, move_date, order_no, sku, coalesce(product_name, sku) AS product, batch, signed_qty, qty, loaded_at
FROM (
    SELECT 'inbound' AS movement, inbound_date AS move_date, NULL::VARCHAR AS order_no, sku, batch,
           qty AS signed_qty, qty, loaded_at
    FROM dated_inbound_lines
    UNION ALL
    SELECT 'shipment', ship_date, order_no, sku, batch, -qty, qty, loaded_at
    FROM dated_order_lines WHERE ship_date IS NOT NULL
    UNION ALL
    SELECT 'return', return_date, order_id, sku, batch, qty, qty, loaded_at
    FROM dated_return_lines WHERE restocked
)
LEFT JOIN products USING (sku)
