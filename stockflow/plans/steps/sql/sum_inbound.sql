SELECT sku, batch, qty FROM report_groups WHERE report = 'inbound'
