WITH returned AS (
    SELECT order_id, sku, batch, coalesce(sum(qty), 0)::BIGINT AS returned_qty, min(return_date) AS first_return,
           coalesce(order_id IN (SELECT order_no FROM order_lines), false) AS known
    FROM dated_return_lines GROUP BY 1, 2, 3
)
SELECT order_id, r.sku, r.batch, returned_qty, coalesce(sum(l.qty), 0)::BIGINT AS shipped_qty,
       CASE WHEN NOT known THEN 'unknown_order' WHEN count(ship_date) = 0 THEN 'not_shipped'
            WHEN first_return < min(ship_date) THEN 'before_shipment'
            WHEN returned_qty > shipped_qty THEN 'over_returned' ELSE 'ok' END AS verdict
FROM returned r
LEFT JOIN plain_order_lines l
  ON l.order_no = r.order_id AND l.sku = r.sku AND l.batch IS NOT DISTINCT FROM r.batch AND ship_date IS NOT NULL
GROUP BY order_id, r.sku, r.batch, returned_qty, first_return, known
