WITH periods AS (
    SELECT snapshot_date AS from_date, next_date AS to_date FROM snapshot_calendar WHERE next_date IS NOT NULL
),
differences AS (
    SELECT from_date, to_date, product, batch, sum(qty) AS difference
    FROM (
        SELECT p.*, product, batch, qty FROM periods p JOIN levels ON snapshot_date = to_date
        UNION ALL SELECT p.*, product, batch, -qty FROM periods p JOIN levels ON snapshot_date = from_date
        UNION ALL SELECT p.*, product, batch, -signed_qty
        FROM periods p JOIN ledger ON move_date >= from_date AND move_date < to_date
    )
    GROUP BY 1, 2, 3, 4
)
SELECT from_date, product, to_date, count(*) AS batches_off, sum(greatest(difference, 0))::BIGINT AS surplus_qty,
       sum(greatest(-difference, 0))::BIGINT AS missing_qty
FROM differences WHERE difference <> 0 GROUP BY 1, 2, 3
