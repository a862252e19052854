SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY page, pos))::INT AS seq, page, order_id
FROM listed_ids QUALIFY seq <= 10000
