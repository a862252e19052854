WITH shipped AS (
    SELECT product, batch, move_date AS ship_date, best_before, coalesce(sum(qty), 0)::BIGINT AS qty
    FROM ledger JOIN batch_expiries USING (product, batch) WHERE movement = 'shipment' GROUP BY 1, 2, 3, 4
),
stocked AS (SELECT * FROM levels JOIN batch_expiries USING (product, batch) WHERE qty > 0)
SELECT s.product, s.batch, ship_date, s.qty, k.batch AS skipped_batch,
       (s.best_before - k.best_before)::INT AS days_earlier
FROM shipped s
JOIN stocked k
  ON k.product = s.product AND k.snapshot_date = ship_date
 AND k.best_before >= ship_date AND k.best_before < s.best_before
QUALIFY row_number() OVER (PARTITION BY s.product, s.batch, ship_date ORDER BY k.best_before, k.batch) = 1
