SELECT sku, batch, coalesce(sum(signed_qty), 0)::BIGINT AS balance_qty, count(*) AS movements,
       max(move_date) AS last_move_date
FROM ledger GROUP BY 1, 2
