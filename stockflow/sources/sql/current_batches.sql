SELECT request_key, lines
FROM decoded_batches WHERE usable
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key)
