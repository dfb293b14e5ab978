-- The ledger with the marks that reports go by. None of the marks is null.
SELECT *, date_trunc('month', trade_date)::DATE AS month_start,
       coalesce(jpy_amount, 0) AS yen,
       CASE flow_type WHEN 'IN' THEN 1 WHEN 'OUT' THEN -1 ELSE 0 END AS sign,
       starts_with(category2_name, '資金移動') IS TRUE AS is_transfer,
       contains(memo, '削除済み') IS TRUE AS is_deleted,
       (flow_type = 'CF_IN' AND category2_name = '月末残高') IS TRUE AS is_balance,
       segment IS NOT NULL AND memo IS NOT NULL AND NOT is_transfer AND NOT is_deleted AS on_dashboard
FROM ledger
