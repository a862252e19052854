SELECT run_id, sitting, count(t.request_key) AS trace_rows, count(DISTINCT t.order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (SELECT run_id, if(max(created_until) <= DATE '2024-04-01', 1, 2) AS sitting FROM order_pages GROUP BY 1)
LEFT JOIN listed_ids i USING (run_id)
LEFT JOIN traced_lines t ON t.request_key = i.order_id
GROUP BY 1, 2
