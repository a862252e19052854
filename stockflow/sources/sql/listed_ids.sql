SELECT * FROM page_entries SEMI JOIN taken_pages USING (run_id, page)
