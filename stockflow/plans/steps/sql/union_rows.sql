SELECT * FROM plain_order_lines
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at, row_no) FROM csv_lines
