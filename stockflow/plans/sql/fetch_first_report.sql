SELECT response_id, p.report_id,
       CASE WHEN p.report_id IS NULL THEN 'no_report' WHEN body IS NULL THEN 'download_failed'
            ELSE 'saved' END AS outcome,
       octet_length(body) AS byte_count, sha256(body) AS sha256
FROM first_reports p
LEFT JOIN report_files f ON f.report_id = p.report_id AND f.status = 200 AND octet_length(f.body) > 0
