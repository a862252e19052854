SELECT snapshot_date, product, batch, coalesce(sum(qty), 0)::BIGINT AS qty
FROM snapshot_rows GROUP BY 1, 2, 3
