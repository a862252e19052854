SELECT movement, move_date, order_no, sku, product, batch, signed_qty FROM ledger
