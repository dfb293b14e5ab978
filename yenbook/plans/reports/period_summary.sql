-- Income, spending, net and change for every month, segment filter and currency filter.
WITH passing AS (
    SELECT *
    FROM {{marked_entries}} AS entries,
         unnest(['total', segment]) AS segments(segment_filter),
         unnest(list_distinct(['ALL', currency])) AS currencies(currency_filter)
    WHERE NOT is_transfer
),
grid AS (
    FROM {{ledger_months}}, {{segment_filters}}, (SELECT currency AS currency_filter FROM ledger UNION SELECT 'ALL')
)
SELECT month_start, segment_filter, currency_filter,
       sum(if(sign = 1 OR is_balance, yen, 0))::DECIMAL(30, 4) AS in_jpy,
       sum(if(sign = -1, yen, 0))::DECIMAL(30, 4) AS out_jpy,
       (in_jpy - out_jpy)::DECIMAL(30, 4) AS total_jpy,
       coalesce(lag(sum(sign * yen)) OVER (PARTITION BY segment_filter, currency_filter ORDER BY month_start), 0)
           ::DECIMAL(30, 4) AS prev_total_jpy,
       (total_jpy - prev_total_jpy)::DECIMAL(30, 4) AS mom_diff_jpy
FROM grid LEFT JOIN passing USING (month_start, segment_filter, currency_filter)
GROUP BY month_start, segment_filter, currency_filter
