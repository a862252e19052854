SELECT sku, backlog_date, count(*) AS open_lines, coalesce(sum(qty), 0)::BIGINT AS open_qty,
       min(order_date) AS oldest_order_date
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS backlog_date)
JOIN plain_order_lines ON order_date <= backlog_date AND (ship_date IS NULL OR ship_date > backlog_date)
WHERE sku IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
GROUP BY 1, 2
