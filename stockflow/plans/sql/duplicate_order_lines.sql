SELECT *, count(*) OVER (
    PARTITION BY order_no, order_date, ship_date, sku, description, batch, best_before, status) AS copies
FROM plain_order_lines QUALIFY copies > 1
