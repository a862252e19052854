WITH RECURSIVE steps AS (
    SELECT try_cast(request_key AS BIGINT) AS origin, max(inbound_id) AS target
    FROM inbound_sightings WHERE regexp_full_match(request_key, '\d+')
    GROUP BY 1 HAVING target > origin
),
walks AS (
    SELECT origin, target, 1::BIGINT AS walked FROM steps WHERE origin NOT IN (SELECT target FROM steps)
    UNION ALL
    SELECT w.origin, s.target, walked + 1 FROM walks w JOIN steps s ON s.origin = w.target
)
SELECT origin AS start_cursor, max(target) AS resume_cursor, max(walked) AS step_count FROM walks GROUP BY 1
