-- How far revaluing would move the dashboard.
SELECT month_start, segment, stored.currency, count(*) AS entries, count(*) FILTER (NOT revalued) AS unrated,
       count(*) FILTER (stored.jpy_amount IS DISTINCT FROM fresh.jpy_amount) AS changed,
       sum(sign * yen)::DECIMAL(30, 4) AS before_jpy,
       sum(sign * coalesce(fresh.jpy_amount, 0))::DECIMAL(30, 4) AS after_jpy,
       (after_jpy - before_jpy)::DECIMAL(30, 4) AS impact_jpy
FROM {{marked_entries}} AS stored JOIN {{ledger_revalue}} AS fresh USING (id)
WHERE on_dashboard AND sign <> 0
GROUP BY month_start, segment, stored.currency
