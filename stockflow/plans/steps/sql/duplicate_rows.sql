SELECT *, count(*) OVER (PARTITION BY snapshot_date, product, batch) AS copies FROM snapshot_rows QUALIFY copies > 1
