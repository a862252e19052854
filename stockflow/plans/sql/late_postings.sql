SELECT movement, week_start, sku, coalesce(sum(qty) FILTER (NOT late), 0)::BIGINT AS reported_qty,
       coalesce(sum(qty) FILTER (late), 0)::BIGINT AS late_qty, count(*) FILTER (late) AS late_lines,
       max(loaded_at) FILTER (late) AS last_loaded_at
FROM (
    SELECT *, date_trunc('week', move_date)::DATE AS week_start, loaded_at::DATE > week_start + 7 AS late FROM ledger
)
GROUP BY 1, 2, 3 HAVING late_lines > 0
