SELECT g.report, tab, sku, description, batch, sellable, qty
FROM report_groups g
JOIN report_routes r
  ON r.report = g.report AND match_value = CASE match_on WHEN 'sku' THEN sku WHEN 'description' THEN description END
