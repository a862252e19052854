SELECT * EXCLUDE (fetched_at, usable) FROM decoded_orders
