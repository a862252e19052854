SELECT * EXCLUDE (sellable) FROM routed_groups WHERE report = 'sales' ORDER BY tab, sku, description, batch
