SELECT sku, batch, qty, description FROM report_groups WHERE report = 'inbound'
