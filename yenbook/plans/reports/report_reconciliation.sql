-- From the dashboard's total to the entry screen's.
SELECT month_start,
       sum(if(on_dashboard, flow, 0))::DECIMAL(30, 4) AS dashboard_jpy,
       sum(if(segment IS NULL, flow, 0))::DECIMAL(30, 4) AS unassigned_jpy,
       sum(if(segment IS NOT NULL AND memo IS NULL, flow, 0))::DECIMAL(30, 4) AS null_memo_jpy,
       sum(if(segment IS NOT NULL AND is_deleted, flow, 0))::DECIMAL(30, 4) AS deleted_jpy,
       sum(if(is_balance, yen, 0))::DECIMAL(30, 4) AS balances_jpy,
       sum(if(is_balance, yen, flow))::DECIMAL(30, 4) AS period_jpy
FROM (SELECT *, if(is_transfer, 0, sign * yen) AS flow FROM {{marked_entries}})
GROUP BY month_start
