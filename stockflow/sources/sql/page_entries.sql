SELECT run_id, page, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) ->> 'WebshopOrderId' AS order_id
FROM listing_pages
