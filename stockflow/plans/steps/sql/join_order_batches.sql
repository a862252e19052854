SELECT request_key, times_listed, order_id, len(lines)::INT AS line_count
FROM (SELECT order_id AS request_key, count(*) AS times_listed FROM listed_ids GROUP BY 1)
JOIN current_orders USING (request_key) JOIN current_batches USING (request_key)
