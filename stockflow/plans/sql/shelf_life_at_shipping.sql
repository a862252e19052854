SELECT sku, date_trunc('month', ship_date)::DATE AS month, sum(units)::BIGINT AS qty,
       sum(if(days_left < 0, units, 0))::BIGINT AS expired_qty,
       sum(if(days_left BETWEEN 0 AND 30, units, 0))::BIGINT AS short_qty,
       min(days_left)::INT AS min_days_left, sum(units * days_left) / sum(units) AS mean_days_left
FROM (SELECT sku, ship_date, qty AS units, best_before - ship_date AS days_left FROM plain_order_lines)
WHERE sku IS NOT NULL AND days_left IS NOT NULL AND units > 0
GROUP BY 1, 2
