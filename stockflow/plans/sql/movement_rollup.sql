SELECT CASE grouping(sku, month) WHEN 0 THEN 'sku_month' WHEN 1 THEN 'sku' ELSE 'total' END AS grain, sku, month,
       coalesce(sum(qty) FILTER (movement = 'inbound'), 0)::BIGINT AS inbound_qty,
       coalesce(sum(qty) FILTER (movement = 'shipment'), 0)::BIGINT AS shipped_qty,
       coalesce(sum(qty) FILTER (movement = 'return'), 0)::BIGINT AS returned_qty,
       coalesce(sum(signed_qty), 0)::BIGINT AS net_qty
FROM (SELECT *, date_trunc('month', move_date)::DATE AS month FROM ledger WHERE move_date IS NOT NULL)
GROUP BY ROLLUP (sku, month)
