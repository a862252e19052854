SELECT product, batch, coalesce(sum(qty) FILTER (section = 'opening'), 0)::BIGINT AS opening_qty,
       coalesce(sum(qty) FILTER (section = 'closing'), 0)::BIGINT AS closing_qty,
       closing_qty - opening_qty AS change_qty
FROM week_sections GROUP BY 1, 2
