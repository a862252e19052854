SELECT product, batch, qty, best_before, (best_before - snapshot_date)::INT AS days_left,
       CASE WHEN days_left IS NULL THEN 'unknown' WHEN days_left < 0 THEN 'expired'
            WHEN days_left <= 30 THEN 'soon' ELSE 'ok' END AS band
FROM levels LEFT JOIN batch_expiries USING (product, batch)
WHERE snapshot_date = DATE '2024-06-23' AND qty > 0
