SELECT response_id, request_key, fetched_at FROM decoded_orders WHERE usable
