SELECT action, s.order_no, s.sku, s.batch, s.best_before, t.ship_date AS old_ship_date, s.ship_date AS new_ship_date,
       t.status AS old_status, s.status AS new_status, t.qty AS old_qty, s.qty AS new_qty
FROM merge_plan s
LEFT JOIN plain_order_lines t
  ON action = 'update' AND t.order_no = s.order_no AND t.sku = s.sku AND t.batch = s.batch
 AND t.best_before IS NOT DISTINCT FROM s.best_before
WHERE action <> 'update' OR t.ship_date IS DISTINCT FROM s.ship_date OR t.status IS DISTINCT FROM s.status
   OR t.qty IS DISTINCT FROM s.qty
