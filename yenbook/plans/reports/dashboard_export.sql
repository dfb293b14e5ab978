-- The dashboard with one row per month.
SELECT strftime(month_start, '%Y-%m') AS year_month, 'avg' AS rate_mode, * EXCLUDE (month_start)
FROM (
    PIVOT {{dashboard_summary}} ON view_name IN ('total', 'corporate', 'personal', 'unassigned')
    USING first(now_jpy) AS now, first(prev_jpy) AS prev
    GROUP BY month_start
)
