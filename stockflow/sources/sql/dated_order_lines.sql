-- Serials from -693593 up to 2958466 are the years 1 to 9999.
SELECT order_no,
       CASE WHEN order_serial >= -693593 AND order_serial < 2958466
            THEN DATE '1899-12-30' + try_cast(floor(order_serial) AS INT) END AS order_date,
       CASE WHEN ship_serial >= -693593 AND ship_serial < 2958466
            THEN DATE '1899-12-30' + try_cast(floor(ship_serial) AS INT) END AS ship_date,
       sku, description, qty, batch,
       CASE WHEN best_before_serial >= -693593 AND best_before_serial < 2958466
            THEN DATE '1899-12-30' + try_cast(floor(best_before_serial) AS INT) END AS best_before,
       status, loaded_at, order_serial, ship_serial, best_before_serial
FROM order_lines
