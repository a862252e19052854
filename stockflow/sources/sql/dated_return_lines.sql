SELECT order_id,
       CASE WHEN return_serial >= -693593 AND return_serial < 2958466
            THEN DATE '1899-12-30' + try_cast(floor(return_serial) AS INT) END AS return_date,
       sku, description, qty, batch, sellable, return_cause, loaded_at,
       contains(sellable, 'Opgeboekt bij voorraad: Verkoopbaar') AS restocked
FROM return_lines
