SELECT *, concat_ws(',',
    CASE WHEN coalesce(order_no, '') = '' THEN 'no_order_no' END,
    CASE WHEN coalesce(sku, '') = '' THEN 'no_sku' END,
    CASE WHEN order_date IS NULL THEN 'no_order_date' END,
    CASE WHEN coalesce(qty, 0) < 1 THEN 'bad_qty' END,
    CASE WHEN ship_date IS NOT NULL AND coalesce(batch, '') = '' THEN 'no_batch' END,
    CASE WHEN ship_date < order_date THEN 'shipped_before_ordered' END,
    CASE WHEN ship_date > best_before THEN 'shipped_expired' END) AS reasons
FROM plain_order_lines WHERE reasons <> ''
