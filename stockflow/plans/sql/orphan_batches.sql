-- levenshtein counts bytes, so this holds for codes in ASCII.
WITH orphans AS (
    SELECT sku, batch, count(*) AS line_count
    FROM (SELECT sku, batch FROM order_lines UNION ALL SELECT sku, batch FROM return_lines)
    ANTI JOIN inbound_lines USING (sku, batch)
    WHERE sku IS NOT NULL AND batch <> '' GROUP BY 1, 2
),
nearest AS (
    SELECT o.sku, o.batch, i.batch AS suggestion,
           levenshtein(upper(trim(o.batch, ' ')), upper(trim(i.batch, ' ')))::INT AS distance
    FROM orphans o JOIN inbound_lines i ON i.sku = o.sku AND i.batch <> ''
    WHERE distance <= 1
    QUALIFY row_number() OVER (PARTITION BY o.sku, o.batch ORDER BY distance, suggestion) = 1
)
SELECT * FROM orphans LEFT JOIN nearest USING (sku, batch)
