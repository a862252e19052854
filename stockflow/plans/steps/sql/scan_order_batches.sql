SELECT response_id, request_key, status, len(lines)::INT AS line_count FROM decoded_batches
