SELECT sku, batch, return_date - days_back::INT AS window_start, count(*) AS line_count,
       coalesce(sum(qty), 0)::BIGINT AS qty
FROM (SELECT *, unnest(range(7)) AS days_back FROM dated_return_lines)
WHERE return_date IS NOT NULL AND sku IS NOT NULL AND batch IS NOT NULL AND NOT restocked
GROUP BY 1, 2, 3 HAVING count(*) >= 3
