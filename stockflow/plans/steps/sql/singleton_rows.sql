SELECT * FROM snapshot_rows QUALIFY count(*) OVER (PARTITION BY snapshot_date, product, batch) = 1
