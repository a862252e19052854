SELECT * FROM current_orders
WHERE try_cast(ordered AS TIMESTAMP) >= TIMESTAMP '2024-04-01'
  AND try_cast(ordered AS TIMESTAMP) < TIMESTAMP '2024-05-01'
