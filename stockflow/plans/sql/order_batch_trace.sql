SELECT t.* EXCLUDE (request_key, pos) FROM listed_ids i JOIN traced_lines t ON t.request_key = i.order_id
