WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original < page_id, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM originals
