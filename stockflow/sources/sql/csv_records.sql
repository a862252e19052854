-- Every record with a filled cell, the header included, as a list of cells.
WITH records AS (
    SELECT report_id, fetched_at, unnest(texts) AS record, generate_subscripts(texts, 1) AS record_no
    FROM (
        SELECT report_id, fetched_at, regexp_extract_all(
            regexp_replace(decode(body), '^\x{FEFF}', '') || chr(10),
            '((?:"(?:[^"]|"")*")?[^,\r\n]*(?:,(?:"(?:[^"]|"")*")?[^,\r\n]*)*)(?:\r\n|\r|\n)', 1) AS texts
        FROM report_files WHERE status = 200
    )
)
SELECT report_id, fetched_at, record_no, list_transform(
    regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS cells
FROM records WHERE list_count(cells) > 0
