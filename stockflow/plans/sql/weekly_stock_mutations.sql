WITH weeks AS (
    SELECT snapshot_date AS week_start FROM snapshot_calendar
    WHERE isodow(snapshot_date) = 1 AND snapshot_date + 6 IN (SELECT snapshot_date FROM snapshot_calendar)
)
SELECT week_start, product, batch,
       sum(if(snapshot_date = week_start, qty, 0))::BIGINT AS opening_qty,
       sum(if(snapshot_date = week_start, 0, qty))::BIGINT AS closing_qty,
       closing_qty - opening_qty AS change_qty
FROM weeks JOIN levels ON snapshot_date IN (week_start, week_start + 6)
GROUP BY 1, 2, 3
