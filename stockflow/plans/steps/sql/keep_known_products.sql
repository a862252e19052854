SELECT * EXCLUDE (signed_quantity) FROM batch_lines JOIN products USING (sku)
