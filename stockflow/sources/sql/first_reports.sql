SELECT f.response_id, r.report_id
FROM feed_responses f LEFT JOIN listed_reports r ON r.response_id = f.response_id AND r.pos = 0
WHERE f.endpoint = 'reports'
