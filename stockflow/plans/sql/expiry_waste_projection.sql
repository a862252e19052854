WITH RECURSIVE volumes AS (
    SELECT product, sum(qty) AS volume FROM ledger
    WHERE movement = 'shipment' AND DATE '2024-06-23' - move_date BETWEEN 1 AND 28 GROUP BY 1
),
queue AS (
    SELECT product, batch, best_before, qty,
           greatest(coalesce(volume, 0), 0) * greatest(best_before - snapshot_date, 0) // 28 AS demand,
           row_number() OVER (PARTITION BY product ORDER BY best_before, batch) AS place
    FROM levels JOIN batch_expiries USING (product, batch) LEFT JOIN volumes USING (product)
    WHERE snapshot_date = DATE '2024-06-23' AND qty > 0
),
walk AS (
    SELECT product, place, 0::HUGEINT AS sold_before FROM queue WHERE place = 1
    UNION ALL
    SELECT product, place + 1, sold_before + least(qty, demand - sold_before)
    FROM walk JOIN queue USING (product, place)
)
SELECT product, batch, best_before, qty, least(qty, demand - sold_before)::BIGINT AS sold_qty,
       qty - sold_qty AS waste_qty
FROM queue JOIN walk USING (product, place)
