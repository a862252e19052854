SELECT t.order_no, t.order_date, if(s.action IS NULL, t.ship_date, s.ship_date) AS ship_date, t.sku, t.description,
       if(s.action IS NULL, t.qty, s.qty) AS qty, t.batch, t.best_before,
       if(s.action IS NULL, t.status, s.status) AS status
FROM plain_order_lines t
LEFT JOIN merge_plan s
  ON s.action = 'update' AND t.order_no = s.order_no AND t.sku = s.sku AND t.batch = s.batch
 AND t.best_before IS NOT DISTINCT FROM s.best_before
UNION ALL
SELECT * EXCLUDE (action) FROM merge_plan WHERE action = 'insert'
