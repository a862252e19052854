SELECT * EXCLUDE (copies, lost_by_default) FROM consolidated_order_lines WHERE NOT lost_by_default
