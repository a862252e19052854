SELECT run_id, page, pos, order_id FROM listed_ids
