SELECT * FROM merged_order_lines
