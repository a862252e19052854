WITH states AS (
    SELECT order_no, sku, batch, best_before, report_id, fetched_at, max(ship_date) AS ship_date,
           max(status) AS status, coalesce(sum(qty), 0)::BIGINT AS qty
    FROM csv_lines WHERE order_no IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY order_no, sku, batch, best_before ORDER BY fetched_at, report_id)
    QUALIFY row_number() OVER w = 1 OR ship_date IS DISTINCT FROM lag(ship_date) OVER w
         OR status IS DISTINCT FROM lag(status) OVER w OR qty IS DISTINCT FROM lag(qty) OVER w
)
SELECT order_no, sku, batch, best_before, (row_number() OVER w)::INT AS version, ship_date, status, qty, report_id,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY order_no, sku, batch, best_before ORDER BY fetched_at, report_id)
