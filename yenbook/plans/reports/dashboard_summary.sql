-- Net flow per month and view, beside the previous month's.
WITH flows AS (
    SELECT month_start, unnest(['total', split_part(segment, '_', 1)]) AS view_name, sign * yen AS flow
    FROM {{marked_entries}}
    WHERE on_dashboard
),
grid AS (SELECT month_start, unnest(['total', 'corporate', 'personal', 'unassigned']) AS view_name
    FROM {{ledger_months}})
SELECT month_start, view_name, coalesce(sum(flow), 0)::DECIMAL(30, 4) AS now_jpy,
       lag(now_jpy, 1, 0) OVER (PARTITION BY view_name ORDER BY month_start) AS prev_jpy
FROM grid LEFT JOIN flows USING (month_start, view_name)
GROUP BY month_start, view_name
