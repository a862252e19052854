SELECT report, tab, description, match_value, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS qty
FROM (
    SELECT 'sales' AS report, description, qty FROM order_lines
    UNION ALL SELECT 'returns', description, qty FROM return_lines
)
JOIN report_routes USING (report)
WHERE match_on = 'description' AND description <> match_value
  AND lower(trim(description, ' ')) = lower(trim(match_value, ' '))
GROUP BY 1, 2, 3, 4
