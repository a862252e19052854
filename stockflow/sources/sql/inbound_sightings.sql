SELECT response_id, request_key, pos,
       CASE WHEN json_type(entry, '$.Id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(entry ->> 'Id' AS BIGINT) END AS inbound_id,
       entry ->> 'Sku' AS sku, (entry ->> 'Quantity')::BIGINT AS qty, entry ->> 'Batch' AS batch,
       entry ->> 'Created' AS created, entry::VARCHAR AS record
FROM feed_entries WHERE endpoint = 'inbounds'
