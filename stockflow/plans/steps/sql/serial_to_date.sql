SELECT order_no, order_date, ship_date, best_before,
       (list_count([order_serial, ship_serial, best_before_serial])
          - list_count([order_date, ship_date, best_before]))::INT AS bad_serials
FROM dated_order_lines
