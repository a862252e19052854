SELECT * EXCLUDE (fetched_at) FROM csv_lines SEMI JOIN first_reports USING (report_id)
