SELECT snapshot_date, date_trunc('week', snapshot_date)::DATE AS start_date, start_date + 6 AS end_date
FROM snapshot_calendar
