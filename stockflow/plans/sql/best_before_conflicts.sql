WITH dates AS (
    SELECT sku, batch, best_before, count(*) AS lines
    FROM (
        SELECT sku, batch, best_before FROM dated_inbound_lines
        UNION ALL SELECT sku, batch, best_before FROM plain_order_lines
    )
    WHERE sku IS NOT NULL AND batch IS NOT NULL AND best_before IS NOT NULL GROUP BY 1, 2, 3
)
SELECT sku, batch, count(*) AS date_count, min(best_before) AS earliest, max(best_before) AS latest,
       first(best_before ORDER BY lines DESC, best_before) AS usual_best_before,
       (sum(lines) - max(lines))::BIGINT AS deviating_lines
FROM dates GROUP BY 1, 2 HAVING count(*) > 1
