SELECT s.report_id, s.order_no, s.sku, s.batch, s.best_before, source_lines, count(*) AS target_rows
FROM (
    SELECT report_id, order_no, sku, batch, best_before, count(*) AS source_lines
    FROM consolidated_csv_lines GROUP BY ALL HAVING count(*) > 1
) s
JOIN plain_order_lines t
  ON t.order_no = s.order_no AND t.sku = s.sku AND t.batch = s.batch
 AND t.best_before IS NOT DISTINCT FROM s.best_before
GROUP BY ALL
