WITH cells AS (
    SELECT 'order_lines' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'inbound_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM inbound_lines)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'return_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM return_lines)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stock_snapshots', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_snapshots)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
-- Serials from -693593 up to 2958466 are the years 1 to 9999.
read AS (
    SELECT *, CASE WHEN NOT ends_with(column_name, '_serial') THEN cell
                   WHEN try_cast(cell AS DOUBLE) >= -693593 AND try_cast(cell AS DOUBLE) < 2958466
                   THEN floor(cell::DOUBLE)::BIGINT::VARCHAR END AS value
    FROM cells
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) FILTER (value IS NULL OR value = '' OR value LIKE ' %' OR value LIKE '% '
                           OR column_name = 'qty' AND value LIKE '-%') AS suspect_count,
       count(DISTINCT value) AS distinct_count
FROM read GROUP BY 1, 2
