SELECT report_id, cells AS header
FROM csv_records
WHERE record_no = 1 AND list_has_all(cells, [
    'OrderNummer', 'BestelDatum', 'Verzenddatum', 'Sku', 'Omschrijving', 'Aantal', 'Batch', 'ThtDatum', 'OrderStatus'])
