-- Unsigned volume by kind of flow, per month and segment filter, with and without transfers.
SELECT grid.*,
       sum(if(sign = 1 OR is_balance, yen, 0))::DECIMAL(30, 4) AS in_jpy,
       sum(if(sign = -1, yen, 0))::DECIMAL(30, 4) AS out_jpy,
       sum(if(flow_type IN ('CF_IN', 'CF_OUT') AND category2_name IS DISTINCT FROM '月末残高', yen, 0))::DECIMAL(30, 4)
           AS cf_jpy,
       coalesce(sum(yen), 0)::DECIMAL(30, 4) AS total_jpy
FROM (SELECT *, unnest([true, false]) AS exclude_transfer FROM {{ledger_months}}, {{segment_filters}}) AS grid
LEFT JOIN {{marked_entries}} AS entries
    ON entries.month_start = grid.month_start AND segment_filter IN ('total', segment)
        AND NOT (exclude_transfer AND is_transfer)
GROUP BY ALL
