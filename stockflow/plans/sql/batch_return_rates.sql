WITH rates AS (
    SELECT sku, batch, shipped::BIGINT AS shipped_qty, coalesce(returned, 0)::BIGINT AS returned_qty,
           returned_qty / shipped_qty AS return_rate
    FROM (SELECT sku, batch, sum(qty) AS shipped FROM plain_order_lines WHERE ship_date IS NOT NULL GROUP BY 1, 2)
    LEFT JOIN (SELECT sku, batch, sum(qty) AS returned FROM return_lines GROUP BY 1, 2) USING (sku, batch)
    WHERE sku IS NOT NULL AND batch IS NOT NULL AND shipped > 0
)
SELECT *, sum(returned_qty) OVER (PARTITION BY sku) / sum(shipped_qty) OVER (PARTITION BY sku) AS sku_rate,
       (rank() OVER (PARTITION BY sku ORDER BY return_rate DESC))::INT AS rate_rank
FROM rates
