SELECT report, tab,
       (row_number() OVER (PARTITION BY report, tab ORDER BY sku, description, batch, sellable))::INT AS row_no,
       sku, description, batch, sellable, qty
FROM routed_groups
