SELECT * EXCLUDE (request_key) FROM inbound_sightings WHERE inbound_id > 1
