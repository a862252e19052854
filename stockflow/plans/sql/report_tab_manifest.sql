SELECT report, tab, tab_order, count(sku) AS row_count, count(DISTINCT batch) AS batches,
       coalesce(sum(qty), 0)::BIGINT AS qty
FROM report_routes LEFT JOIN routed_groups USING (report, tab)
GROUP BY 1, 2, 3
