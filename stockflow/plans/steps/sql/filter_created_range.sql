SELECT request_key, order_id, ordered FROM current_orders SEMI JOIN current_batches USING (request_key)
WHERE request_key IN (SELECT order_id FROM listed_ids)
  AND try_cast(ordered AS TIMESTAMP) >= TIMESTAMP '2024-04-01'
  AND try_cast(ordered AS TIMESTAMP) < TIMESTAMP '2024-05-01'
