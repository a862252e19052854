WITH dates AS (
    SELECT cell, CASE
        WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN
            CASE WHEN cell::DOUBLE >= -693593 AND cell::DOUBLE < 2958466
                 THEN DATE '1899-12-30' + floor(cell::DOUBLE)::INT END
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' THEN try_cast(cell AS DATE) END AS day
    FROM (SELECT DISTINCT unnest([order_date, ship_date, best_before]) AS cell FROM csv_texts)
)
SELECT report_id, fetched_at, row_no, order_no, o.day AS order_date, s.day AS ship_date, sku, description,
       CASE WHEN regexp_full_match(t.qty, '-?\d+(\.0+)?') THEN try_cast(split_part(t.qty, '.', 1) AS BIGINT) END AS qty,
       batch, b.day AS best_before, status
FROM csv_texts t
LEFT JOIN dates o ON o.cell = t.order_date
LEFT JOIN dates s ON s.cell = t.ship_date
LEFT JOIN dates b ON b.cell = t.best_before
