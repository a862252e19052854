SELECT report_id, fetched_at, order_no, order_date, ship_date, sku, description,
       (CASE WHEN count(*) = 1 THEN max(qty) ELSE coalesce(sum(qty), 0) END)::BIGINT AS qty,
       batch, best_before, status
FROM csv_lines
GROUP BY report_id, fetched_at, order_no, order_date, ship_date, sku, description, batch, best_before, status
HAVING count(*) = 1 OR NOT (order_no IS NULL OR order_date IS NULL OR ship_date IS NULL OR sku IS NULL
                            OR description IS NULL OR batch IS NULL OR status IS NULL)
