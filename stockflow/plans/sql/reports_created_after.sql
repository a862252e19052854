SELECT response_id, pos, report_id, try_cast(created AS TIMESTAMP) AS created,
       coalesce(status = 200 AND octet_length(body) > 0, false) AS downloaded
FROM listed_reports r LEFT JOIN report_files USING (report_id)
WHERE try_cast(r.created AS TIMESTAMP) > try_cast(request_key AS TIMESTAMP)
