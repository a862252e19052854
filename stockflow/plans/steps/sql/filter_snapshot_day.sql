SELECT * FROM stock_snapshots WHERE snapshot_ts::DATE = DATE '2024-06-23'
