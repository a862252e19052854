SELECT request_key, pos, line ->> '$.Sku' AS sku,
       (line ->> '$.Quantity')::BIGINT AS signed_quantity, abs(signed_quantity) AS quantity,
       line ->> '$.BatchContent.Title' AS batch_title, line ->> '$.BatchContent.BestBefore' AS batch_bestbeforedate
FROM (SELECT request_key, (generate_subscripts(lines, 1) - 1)::INT AS pos, unnest(lines) AS line FROM current_batches)
