SELECT * REPLACE (
    order_date::VARCHAR AS order_date, ship_date::VARCHAR AS ship_date,
    coalesce(best_before::VARCHAR, '') AS best_before)
FROM plain_order_lines
