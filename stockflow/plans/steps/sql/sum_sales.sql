SELECT sku, description, batch, qty FROM report_groups WHERE report = 'sales'
