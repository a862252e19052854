SELECT order_no, order_date, ship_date, sku, description, qty, batch, best_before, status
FROM dated_order_lines
