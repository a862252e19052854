WITH days AS (
    SELECT sku, batch, move_date, coalesce(sum(signed_qty), 0)::BIGINT AS net_qty,
           (sum(net_qty) OVER (PARTITION BY sku, batch ORDER BY move_date))::BIGINT AS balance_qty
    FROM ledger WHERE sku IS NOT NULL AND batch IS NOT NULL AND move_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, bool_or(balance_qty < 0) OVER (PARTITION BY sku, batch ORDER BY move_date) AS ever_negative FROM days
