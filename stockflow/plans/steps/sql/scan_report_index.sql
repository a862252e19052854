SELECT * FROM listed_reports
