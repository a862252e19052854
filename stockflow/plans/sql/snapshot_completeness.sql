WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM snapshot_rows
),
per_key AS (
    SELECT snapshot_date, product, batch, count(*) AS n, count(*) - count(qty) AS null_rows,
           count(*) FILTER (qty < 0) AS negatives
    FROM snapshot_rows GROUP BY 1, 2, 3
),
skipped AS (
    (SELECT snapshot_date + 1 AS day, product, batch FROM per_key
     INTERSECT SELECT snapshot_date - 1, product, batch FROM per_key)
    EXCEPT SELECT snapshot_date, product, batch FROM per_key
)
SELECT c.snapshot_date, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(sum(null_rows), 0)::BIGINT AS null_qty_rows,
       coalesce(sum(negatives), 0)::BIGINT AS negative_rows,
       (SELECT count(*) FROM skipped WHERE day = c.snapshot_date) AS skipped_keys
FROM calendar c LEFT JOIN per_key USING (snapshot_date)
GROUP BY c.snapshot_date
