SELECT run_id, page, i.pos, t.pos AS line_pos, t.* EXCLUDE (request_key, pos)
FROM (SELECT run_id, min(created_since) AS starts, max(created_until) AS ends FROM order_pages GROUP BY 1)
JOIN listed_ids i USING (run_id) JOIN traced_lines t ON t.request_key = i.order_id
WHERE starts < DATE '2024-05-01' AND ends > DATE '2024-04-01'
  AND (starts >= DATE '2024-04-01' AND ends <= DATE '2024-05-01'
       OR try_cast(ordered AS TIMESTAMP) >= DATE '2024-04-01' AND try_cast(ordered AS TIMESTAMP) < DATE '2024-05-01')
