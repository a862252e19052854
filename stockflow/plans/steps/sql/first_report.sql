SELECT * FROM first_reports
