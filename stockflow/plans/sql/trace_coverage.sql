WITH outcomes AS (
    SELECT date_trunc('month', ship_date)::DATE AS month, sku, qty, CASE
        WHEN NOT EXISTS (SELECT 1 FROM current_orders WHERE request_key = order_no) THEN 'no_order'
        WHEN NOT EXISTS (SELECT 1 FROM current_batches WHERE request_key = order_no) THEN 'no_batches'
        WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = l.sku) THEN 'unlisted_sku'
        WHEN batch IS NULL THEN 'no_batch'
        WHEN NOT EXISTS (
            SELECT 1 FROM batch_lines b WHERE request_key = order_no AND b.sku = l.sku AND batch_title = batch
        ) THEN 'not_in_document'
        ELSE 'traced' END AS outcome
    FROM plain_order_lines l WHERE ship_date IS NOT NULL
)
SELECT month, sku, outcome, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS qty FROM outcomes GROUP BY 1, 2, 3
