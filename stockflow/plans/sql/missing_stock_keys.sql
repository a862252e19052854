WITH opening AS (SELECT product, batch FROM snapshot_rows WHERE snapshot_date = DATE '2024-06-17'),
closing AS (SELECT product, batch FROM snapshot_rows WHERE snapshot_date = DATE '2024-06-23')
SELECT *, 'appeared' AS direction FROM (FROM closing EXCEPT FROM opening)
UNION ALL
SELECT *, 'disappeared' FROM (FROM opening EXCEPT FROM closing)
