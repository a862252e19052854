SELECT * EXCLUDE (sellable) FROM routed_groups WHERE report = 'sales'
