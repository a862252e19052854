WITH lines AS (
    SELECT 'sales' AS report, sku, description, qty,
           CASE WHEN sku IS NULL OR description IS NULL OR batch IS NULL THEN 'null_key' END AS dropped
    FROM order_lines
    UNION ALL
    SELECT 'inbound', sku, product_name, qty, NULL FROM inbound_lines LEFT JOIN products USING (sku)
    UNION ALL
    SELECT 'returns', sku, description, qty,
           CASE WHEN sku IS NULL OR sellable IS NULL THEN 'null_key' WHEN NOT restocked THEN 'not_restocked' END
    FROM dated_return_lines
),
routed AS (
    SELECT *, (
        SELECT count(*) FROM report_routes r
        WHERE r.report = l.report AND match_value =
            CASE match_on WHEN 'sku' THEN coalesce(sku, '') WHEN 'description' THEN coalesce(description, '') END
    ) AS tabs
    FROM lines l
)
SELECT report, sku,
       coalesce(dropped, CASE tabs WHEN 0 THEN 'no_tab' WHEN 1 THEN 'one_tab' ELSE 'several_tabs' END) AS fate,
       count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS qty
FROM routed GROUP BY 1, 2, 3
