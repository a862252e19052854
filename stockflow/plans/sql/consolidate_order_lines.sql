SELECT * FROM consolidated_order_lines
