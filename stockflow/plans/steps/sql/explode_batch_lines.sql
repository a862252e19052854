SELECT * EXCLUDE (signed_quantity) FROM batch_lines
