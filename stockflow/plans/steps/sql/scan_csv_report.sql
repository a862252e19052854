SELECT * EXCLUDE (fetched_at) FROM csv_texts
