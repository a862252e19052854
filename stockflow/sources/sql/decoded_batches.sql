SELECT response_id, request_key, fetched_at, status, doc IS NOT NULL AS usable,
       CASE WHEN json_type(doc, '$.BatchLines') = 'ARRAY' THEN json_extract(doc, '$.BatchLines[*]') END AS lines
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
        CASE WHEN len(json_keys(body)) > 0 THEN body END END AS doc
    FROM order_batches
)
