SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
FROM (SELECT DISTINCT snapshot_date FROM snapshot_rows)
