-- The opening and closing rows of the week under review, with zeros for absent keys.
WITH days(section, snapshot_date) AS (VALUES ('opening', DATE '2024-06-17'), ('closing', DATE '2024-06-23')),
stock_keys AS (SELECT DISTINCT product, batch FROM snapshot_rows JOIN days USING (snapshot_date))
SELECT d.section, d.snapshot_date, k.product, k.batch, CASE WHEN s.snapshot_date IS NULL THEN 0 ELSE s.qty END AS qty
FROM days d JOIN stock_keys k ON true
LEFT JOIN snapshot_rows s
  ON s.snapshot_date = d.snapshot_date
 AND s.product IS NOT DISTINCT FROM k.product AND s.batch IS NOT DISTINCT FROM k.batch
