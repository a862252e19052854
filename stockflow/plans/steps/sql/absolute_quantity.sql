SELECT request_key, pos, sku, signed_quantity, quantity FROM batch_lines
