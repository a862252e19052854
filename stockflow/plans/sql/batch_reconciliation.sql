WITH terms AS (
    SELECT product, batch, 'opening' AS term, qty FROM levels WHERE snapshot_date = DATE '2024-06-17'
    UNION ALL SELECT product, batch, 'closing', qty FROM levels WHERE snapshot_date = DATE '2024-06-23'
    UNION ALL SELECT product, batch, movement, qty FROM ledger
    WHERE move_date >= DATE '2024-06-17' AND move_date < DATE '2024-06-23'
)
SELECT product, batch,
       coalesce(sum(qty) FILTER (term = 'opening'), 0)::BIGINT AS opening_qty,
       coalesce(sum(qty) FILTER (term = 'inbound'), 0)::BIGINT AS inbound_qty,
       coalesce(sum(qty) FILTER (term = 'shipment'), 0)::BIGINT AS shipped_qty,
       coalesce(sum(qty) FILTER (term = 'return'), 0)::BIGINT AS returned_qty,
       coalesce(sum(qty) FILTER (term = 'closing'), 0)::BIGINT AS closing_qty,
       closing_qty - (opening_qty + inbound_qty - shipped_qty + returned_qty) AS unexplained_qty
FROM terms GROUP BY 1, 2
