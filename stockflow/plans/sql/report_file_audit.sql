WITH counts AS (
    SELECT h.report_id, count(row_no) AS data_rows,
           count(t.order_date) - count(l.order_date) + count(t.ship_date) - count(l.ship_date)
             + count(t.best_before) - count(l.best_before) + count(t.qty) - count(l.qty) AS bad_cells,
           count(row_no) FILTER (t.order_no IS NULL OR t.sku IS NULL OR t.batch IS NULL) AS keyless_rows
    FROM csv_headers h LEFT JOIN csv_texts t USING (report_id) LEFT JOIN csv_lines l USING (report_id, row_no)
    GROUP BY 1
)
SELECT report_id,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'failed' WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
            WHEN data_rows IS NULL THEN 'missing_header' ELSE 'readable' END AS outcome,
       data_rows, bad_cells, keyless_rows
FROM report_files LEFT JOIN counts USING (report_id)
