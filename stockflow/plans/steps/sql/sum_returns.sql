SELECT sku, coalesce(description, '') AS description, coalesce(batch, '') AS batch, sellable,
       coalesce(sum(qty), 0)::BIGINT AS qty
FROM return_lines WHERE sku IS NOT NULL AND sellable IS NOT NULL GROUP BY 1, 2, 3, 4
