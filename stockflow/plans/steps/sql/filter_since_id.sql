SELECT * EXCLUDE (request_key, record) FROM inbound_sightings WHERE inbound_id > 1
