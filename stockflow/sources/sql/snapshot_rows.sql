SELECT snapshot_ts::DATE AS snapshot_date, product, batch, qty
FROM stock_snapshots WHERE snapshot_ts IS NOT NULL
