-- entries is null unless the request succeeded with a JSON array.
SELECT run_id, page, status,
       CASE WHEN status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS entries
FROM order_pages
