SELECT run_id, page, status, len(entries)::INT AS order_count FROM listing_pages
