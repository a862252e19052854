SELECT order_id, return_date, sku, coalesce(description, '') AS description, qty, coalesce(batch, '') AS batch,
       sellable, return_cause
FROM dated_return_lines
