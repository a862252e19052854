SELECT request_key, pos, batch_title, batch_bestbeforedate, shipped
FROM batch_lines LEFT JOIN current_orders USING (request_key)
