SELECT * FROM page_entries
