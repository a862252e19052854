SELECT l.snapshot_date, l.product, l.batch, l.qty, median(n.qty)::DOUBLE AS usual_qty
FROM levels l
JOIN levels n
  ON n.product IS NOT DISTINCT FROM l.product AND n.batch IS NOT DISTINCT FROM l.batch
 AND abs(n.snapshot_date - l.snapshot_date) BETWEEN 1 AND 3
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 4 AND abs(l.qty - usual_qty) > 10 AND abs(l.qty - usual_qty) > 3 * abs(usual_qty)
