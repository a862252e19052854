SELECT if(section = 'opening', 1, 3) AS section_order, section, snapshot_date AS as_of_date, product, batch, qty
FROM week_sections
UNION ALL
SELECT 2, 'change', NULL, product, batch, change_qty FROM week_changes
