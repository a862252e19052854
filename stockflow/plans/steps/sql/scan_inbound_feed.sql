SELECT response_id, request_key, pos, record FROM inbound_sightings
