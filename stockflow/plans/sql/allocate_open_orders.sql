WITH demand AS (
    SELECT coalesce(product_name, sku) AS product, order_no, sum(qty) AS units, min(order_date) AS day
    FROM plain_order_lines LEFT JOIN products USING (sku)
    WHERE sku IS NOT NULL AND order_no IS NOT NULL AND qty > 0 AND ship_date IS NULL
      AND status IS DISTINCT FROM 'cancelled'
    GROUP BY 1, 2
),
waiting AS (
    SELECT *, sum(units) OVER (PARTITION BY product ORDER BY day NULLS LAST, order_no) AS upto FROM demand
),
lots AS (
    SELECT product, batch, qty AS units,
           sum(qty) OVER (PARTITION BY product ORDER BY best_before NULLS LAST, batch) AS upto
    FROM levels LEFT JOIN batch_expiries USING (product, batch)
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM levels) AND qty > 0 AND batch IS NOT NULL
      AND coalesce(best_before >= snapshot_date, true)
),
taken AS (
    SELECT w.product, order_no, batch,
           (least(w.upto, l.upto) - greatest(w.upto - w.units, l.upto - l.units))::BIGINT AS qty
    FROM waiting w JOIN lots l ON l.product = w.product
    WHERE qty > 0
)
SELECT * FROM taken
UNION ALL
SELECT product, order_no, NULL, (units - coalesce(sum(qty), 0))::BIGINT AS unmet
FROM demand LEFT JOIN taken USING (product, order_no)
GROUP BY product, order_no, units HAVING unmet > 0
