WITH causes AS (
    SELECT sku, coalesce(nullif(lower(trim(split_part(return_cause, ':', 1), ' ')), ''), 'unknown') AS cause,
           count(*) AS line_count, coalesce(sum(r.qty), 0)::BIGINT AS qty,
           coalesce(sum(r.qty) FILTER (restocked), 0)::BIGINT AS restocked_qty
    FROM dated_return_lines r WHERE sku IS NOT NULL GROUP BY 1, 2
)
SELECT sku, (row_number() OVER (PARTITION BY sku ORDER BY qty DESC, cause))::INT AS place,
       cause, line_count, qty, restocked_qty
FROM causes QUALIFY place <= 3
