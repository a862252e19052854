WITH lines AS (
    SELECT sku, batch, qty AS received, inbound_date FROM dated_inbound_lines
    UNION ALL BY NAME SELECT sku, batch, qty AS shipped, ship_date FROM plain_order_lines WHERE ship_date IS NOT NULL
    UNION ALL BY NAME SELECT sku, batch, qty AS returned, restocked FROM dated_return_lines
)
SELECT sku, batch, coalesce(sum(received), 0)::BIGINT AS inbound_qty, coalesce(sum(shipped), 0)::BIGINT AS shipped_qty,
       coalesce(sum(returned) FILTER (restocked), 0)::BIGINT AS restocked_qty,
       coalesce(sum(returned) FILTER (restocked IS NOT true), 0)::BIGINT AS rejected_qty,
       inbound_qty - shipped_qty + restocked_qty AS remaining_qty,
       min(inbound_date) AS first_inbound, min(ship_date) AS first_ship, max(ship_date) AS last_ship,
       CASE WHEN inbound_qty > 0 THEN (shipped_qty - restocked_qty) / inbound_qty END AS sell_through
FROM lines WHERE sku IS NOT NULL AND batch IS NOT NULL GROUP BY 1, 2
