SELECT product, batch, qty FROM snapshot_rows WHERE snapshot_date = DATE '2024-06-17'
