SELECT order_no, min(l.order_date) AS order_date,
       coalesce(sum(qty) FILTER (ship_date IS NOT NULL), 0)::BIGINT AS shipped_qty,
       coalesce(sum(qty) FILTER (ship_date IS NULL), 0)::BIGINT AS open_qty,
       count(DISTINCT ship_date) AS shipments,
       CASE count(ship_date) WHEN count(*) THEN 'complete' WHEN 0 THEN 'open' ELSE 'partial' END AS state,
       CASE WHEN state = 'complete' THEN (max(ship_date) - min(l.order_date))::INT END AS lead_days
FROM plain_order_lines l WHERE order_no IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
GROUP BY 1
