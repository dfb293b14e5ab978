-- Net flow per month and view, counting entries without a memo or a segment too.
WITH flows AS (
    SELECT month_start, sign * yen AS flow,
           unnest(['total', split_part(coalesce(segment, 'unassigned'), '_', 1)]) AS view_name
    FROM {{marked_entries}}
    WHERE NOT is_transfer AND NOT is_deleted
)
SELECT month_start, view_name, coalesce(sum(flow), 0)::DECIMAL(30, 4) AS now_jpy,
       lag(now_jpy, 1, 0) OVER (PARTITION BY view_name ORDER BY month_start) AS prev_jpy
FROM (SELECT month_start, view_name FROM {{dashboard_summary}}) LEFT JOIN flows USING (month_start, view_name)
GROUP BY month_start, view_name
