SELECT * FROM newest_inbounds WHERE inbound_id > 1
