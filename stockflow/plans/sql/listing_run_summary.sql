WITH stops AS (
    SELECT run_id, (SELECT count(*) FROM taken_pages t WHERE t.run_id = r.run_id AND len(entries) >= 30) AS page
    FROM (SELECT DISTINCT run_id FROM order_pages) r
)
SELECT s.run_id, s.page::INT AS stop_page,
       CASE WHEN p.page IS NULL THEN 'missing' WHEN len(entries) > 0 THEN 'short'
            WHEN len(entries) = 0 THEN 'empty' ELSE 'failed' END AS stop_reason,
       stop_reason IN ('short', 'empty') AND pages_ignored = 0 AS complete, id_count, distinct_ids, pages_ignored
FROM stops s
LEFT JOIN listing_pages p ON p.run_id = s.run_id AND p.page = s.page,
LATERAL (SELECT count(*) AS id_count, count(DISTINCT order_id) AS distinct_ids
         FROM listed_ids i WHERE i.run_id = s.run_id),
LATERAL (SELECT count(*) AS pages_ignored
         FROM listing_pages l WHERE l.run_id = s.run_id AND l.page > s.page AND len(l.entries) > 0)
