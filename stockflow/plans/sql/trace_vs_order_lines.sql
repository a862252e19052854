WITH shipped AS (
    SELECT order_no, sku, batch, coalesce(sum(qty), 0)::BIGINT AS export_qty FROM plain_order_lines
    WHERE ship_date IS NOT NULL AND order_no IN (SELECT request_key FROM current_batches) GROUP BY 1, 2, 3
),
documented AS (
    SELECT request_key AS order_no, sku, batch_title AS batch, coalesce(sum(quantity), 0)::BIGINT AS trace_qty
    FROM batch_lines WHERE request_key IN (SELECT order_no FROM order_lines) GROUP BY 1, 2, 3
)
SELECT coalesce(s.order_no, d.order_no) AS order_no, coalesce(s.sku, d.sku) AS sku,
       coalesce(s.batch, d.batch) AS batch, export_qty, trace_qty,
       CASE WHEN trace_qty IS NULL THEN 'export_only' WHEN export_qty IS NULL THEN 'trace_only'
            ELSE 'qty_differs' END AS finding
FROM shipped s
FULL JOIN documented d
  ON s.order_no = d.order_no AND s.sku IS NOT DISTINCT FROM d.sku AND s.batch IS NOT DISTINCT FROM d.batch
WHERE export_qty IS DISTINCT FROM trace_qty
