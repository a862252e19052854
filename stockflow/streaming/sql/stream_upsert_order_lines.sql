WITH per_file AS (
    SELECT order_no, sku, batch, best_before, fetched_at, report_id, max(order_date) AS order_date,
           max(ship_date) AS ship_date, max(description) AS description, sum(qty)::BIGINT AS qty, max(status) AS status
    FROM csv_lines GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT order_no,
       first(order_date ORDER BY fetched_at, report_id) AS order_date,
       last(ship_date ORDER BY fetched_at, report_id) AS ship_date,
       sku,
       first(description ORDER BY fetched_at, report_id) AS description,
       last(qty ORDER BY fetched_at, report_id) AS qty,
       batch, best_before,
       last(status ORDER BY fetched_at, report_id) AS status
FROM per_file GROUP BY order_no, sku, batch, best_before
