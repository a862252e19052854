-- A page is taken if all pages before it are there and full.
SELECT * FROM listing_pages p
WHERE len(entries) > 0 AND page = (
    SELECT count(*) FROM listing_pages e
    WHERE e.run_id = p.run_id AND e.page >= 0 AND e.page < p.page AND len(e.entries) >= 30)
