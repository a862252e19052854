SELECT * FROM plain_order_lines
