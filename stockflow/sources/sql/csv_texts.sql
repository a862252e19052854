SELECT report_id, fetched_at, row_number() OVER (PARTITION BY report_id ORDER BY record_no) AS row_no,
       cells[list_position(header, 'OrderNummer')] AS order_no,
       cells[list_position(header, 'BestelDatum')] AS order_date,
       cells[list_position(header, 'Verzenddatum')] AS ship_date,
       cells[list_position(header, 'Sku')] AS sku,
       cells[list_position(header, 'Omschrijving')] AS description,
       cells[list_position(header, 'Aantal')] AS qty,
       cells[list_position(header, 'Batch')] AS batch,
       cells[list_position(header, 'ThtDatum')] AS best_before,
       cells[list_position(header, 'OrderStatus')] AS status
FROM csv_records JOIN csv_headers USING (report_id)
WHERE record_no > 1
