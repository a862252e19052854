WITH latest AS (
    SELECT * FROM consolidated_csv_lines
    QUALIFY rank() OVER (PARTITION BY order_no, sku, batch, best_before ORDER BY fetched_at DESC, report_id DESC) = 1
)
SELECT * EXCLUDE (report_id, fetched_at), CASE
    WHEN NOT EXISTS (
        SELECT 1 FROM plain_order_lines t
        WHERE t.order_no = s.order_no AND t.sku = s.sku AND t.batch = s.batch
          AND t.best_before IS NOT DISTINCT FROM s.best_before) THEN 'insert'
    WHEN count(*) OVER (PARTITION BY order_no, sku, batch, best_before) = 1 THEN 'update'
    ELSE 'conflict' END AS action
FROM latest s
