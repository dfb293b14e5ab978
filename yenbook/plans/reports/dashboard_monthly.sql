-- Twelve months of net flow per year and view.
SELECT strftime(month_start, '%Y-%m') AS year_month, view_name, coalesce(now_jpy, 0)::DECIMAL(30, 4) AS total_jpy
FROM (SELECT month_start, unnest(['total', 'corporate', 'personal']) AS view_name FROM {{ledger_year_months}})
LEFT JOIN {{dashboard_summary}} AS summary USING (month_start, view_name)
