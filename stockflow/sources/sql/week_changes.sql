SELECT o.product, o.batch, o.qty AS opening_qty, c.qty AS closing_qty, c.qty - o.qty AS change_qty
FROM week_sections o
JOIN week_sections c ON o.product IS NOT DISTINCT FROM c.product AND o.batch IS NOT DISTINCT FROM c.batch
WHERE o.section = 'opening' AND c.section = 'closing'
