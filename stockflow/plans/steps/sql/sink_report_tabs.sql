SELECT report, tab_order, tab, count(sku) AS row_count
FROM report_routes LEFT JOIN routed_groups USING (report, tab)
WHERE report = 'sales' GROUP BY 1, 2, 3
