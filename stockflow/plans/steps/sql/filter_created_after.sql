SELECT response_id, pos, report_id, try_cast(created AS TIMESTAMP) AS created
FROM listed_reports r WHERE try_cast(r.created AS TIMESTAMP) > TIMESTAMP '2024-01-01'
