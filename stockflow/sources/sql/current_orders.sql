SELECT * EXCLUDE (response_id, fetched_at, status, usable)
FROM decoded_orders WHERE usable
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key)
