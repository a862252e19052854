SELECT o.product, o.batch, o.qty AS opening_qty, c.qty AS closing_qty
FROM snapshot_rows o
JOIN snapshot_rows c ON o.product IS NOT DISTINCT FROM c.product AND o.batch IS NOT DISTINCT FROM c.batch
WHERE o.snapshot_date = DATE '2024-06-17' AND c.snapshot_date = DATE '2024-06-23'
