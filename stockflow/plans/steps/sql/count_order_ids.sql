SELECT run_id, count(pos) AS id_count
FROM (SELECT DISTINCT run_id FROM order_pages) LEFT JOIN listed_ids USING (run_id) GROUP BY 1
