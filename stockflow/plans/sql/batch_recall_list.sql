WITH recalled AS (
    SELECT sku, batch, count(*) AS complaints FROM return_lines
    WHERE return_cause LIKE 'tastes off%' OR return_cause LIKE 'bottle leaking%'
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT r.sku, r.batch, b.request_key AS order_no, complaints, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       first_name, last_name, email, street, house_number, house_number_addition, postal_code, city, country
FROM recalled r
JOIN batch_lines b ON b.sku = r.sku AND b.batch_title = r.batch
LEFT JOIN current_orders o ON o.request_key = b.request_key
GROUP BY ALL
