WITH gaps AS (
    SELECT snapshot_date AS base_date,
           snapshot_date + unnest(range(1, coalesce(next_date - snapshot_date, 8 - isodow(snapshot_date))))::INT AS stock_date
    FROM snapshot_calendar
)
SELECT stock_date, product, batch, base_date, sum(counted)::BIGINT AS base_qty, sum(moved)::BIGINT AS net_qty,
       sum(counted + moved)::BIGINT AS qty
FROM (
    SELECT gaps.*, product, batch, qty AS counted, 0 AS moved FROM gaps JOIN levels ON snapshot_date = base_date
    UNION ALL
    SELECT gaps.*, product, batch, 0, coalesce(signed_qty, 0)
    FROM gaps JOIN ledger ON move_date >= base_date AND move_date < stock_date
)
GROUP BY 1, 2, 3, 4
