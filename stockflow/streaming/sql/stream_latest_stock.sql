SELECT product, batch, snapshot_date AS last_date, qty, lag(snapshot_date) OVER w AS previous_date,
       lag(qty) OVER w AS previous_qty, qty - previous_qty AS change_qty
FROM levels WINDOW w AS (PARTITION BY product, batch ORDER BY snapshot_date)
QUALIFY lead(snapshot_date) OVER w IS NULL
