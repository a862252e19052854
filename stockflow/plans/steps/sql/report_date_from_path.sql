SELECT file_path, nullif(regexp_extract(file_path, '\d{4}-\d{2}-\d{2}'), '') AS report_date FROM workbooks
