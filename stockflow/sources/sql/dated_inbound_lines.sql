SELECT sku, qty, batch, loaded_at,
       CASE WHEN inbound_serial >= -693593 AND inbound_serial < 2958466
            THEN DATE '1899-12-30' + try_cast(floor(inbound_serial) AS INT) END AS inbound_date,
       CASE WHEN best_before_serial >= -693593 AND best_before_serial < 2958466
            THEN DATE '1899-12-30' + try_cast(floor(best_before_serial) AS INT) END AS best_before
FROM inbound_lines
