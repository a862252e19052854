WITH dense AS (
    SELECT c.snapshot_date, k.product, k.batch, coalesce(l.qty, 0) AS qty
    FROM snapshot_calendar c JOIN (SELECT DISTINCT product, batch FROM levels) k ON true
    LEFT JOIN levels l
      ON l.snapshot_date = c.snapshot_date
     AND l.product IS NOT DISTINCT FROM k.product AND l.batch IS NOT DISTINCT FROM k.batch
)
SELECT snapshot_date, product, batch, lag(snapshot_date) OVER w AS previous_date, lag(qty) OVER w AS previous_qty,
       qty, qty - previous_qty AS change_qty
FROM dense WINDOW w AS (PARTITION BY product, batch ORDER BY snapshot_date)
QUALIFY change_qty <> 0
