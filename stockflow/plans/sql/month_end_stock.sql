SELECT last_day(snapshot_date) AS month_end, product, batch, snapshot_date, qty
FROM levels QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY month_end)
