WITH dense AS (
    SELECT p.product, c.snapshot_date, c.next_date, coalesce(sum(l.qty), 0) AS qty
    FROM snapshot_calendar c JOIN (SELECT DISTINCT product FROM levels WHERE product IS NOT NULL) p ON true
    LEFT JOIN levels l ON l.snapshot_date = c.snapshot_date AND l.product = p.product
    GROUP BY 1, 2, 3
),
numbered AS (
    SELECT *, count(*) FILTER (qty > 0) OVER (PARTITION BY product ORDER BY snapshot_date) AS stocked_days FROM dense
)
SELECT product, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshot_days,
       bool_or(next_date IS NULL) AS ongoing
FROM numbered WHERE qty <= 0 AND stocked_days > 0
GROUP BY product, stocked_days
