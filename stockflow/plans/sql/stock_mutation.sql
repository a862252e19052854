SELECT product, batch, opening_qty, closing_qty, change_qty FROM week_changes
