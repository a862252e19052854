SELECT endpoint, response_id, request_key, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS entry
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_extract(body, '$[*]') END AS entries
    FROM feed_responses
)
