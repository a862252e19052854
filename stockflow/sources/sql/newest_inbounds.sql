SELECT inbound_id, response_id, sku, qty, batch, created, count(*) OVER (PARTITION BY inbound_id) AS times_seen
FROM inbound_sightings WHERE inbound_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inbound_id ORDER BY response_id DESC, pos DESC) = 1
