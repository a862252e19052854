WITH feed AS (SELECT sku, batch, coalesce(sum(qty), 0)::BIGINT AS feed_qty FROM newest_inbounds GROUP BY 1, 2),
booked AS (SELECT sku, batch, coalesce(sum(qty), 0)::BIGINT AS export_qty FROM inbound_lines GROUP BY 1, 2)
SELECT coalesce(f.sku, b.sku) AS sku, coalesce(f.batch, b.batch) AS batch, feed_qty, export_qty,
       CASE WHEN export_qty IS NULL THEN 'feed_only' WHEN feed_qty IS NULL THEN 'export_only'
            WHEN feed_qty = export_qty THEN 'equal' ELSE 'qty_differs' END AS finding
FROM feed f FULL JOIN booked b ON f.sku IS NOT DISTINCT FROM b.sku AND f.batch IS NOT DISTINCT FROM b.batch
