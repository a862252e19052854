SELECT DISTINCT product, batch FROM stock_snapshots
