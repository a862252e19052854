WITH stock AS (
    SELECT product, snapshot_date, sum(qty)::BIGINT AS stock_qty FROM levels WHERE product IS NOT NULL GROUP BY 1, 2
),
shipped AS (SELECT product, move_date, sum(qty) AS qty FROM ledger WHERE movement = 'shipment' GROUP BY 1, 2)
SELECT k.product, snapshot_date, stock_qty, coalesce(sum(s.qty), 0)::BIGINT AS shipped_qty,
       CASE WHEN shipped_qty > 0 THEN 28 * stock_qty / shipped_qty END AS cover_days
FROM stock k LEFT JOIN shipped s ON s.product = k.product AND snapshot_date - move_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
