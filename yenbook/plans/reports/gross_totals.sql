-- Gross volume per month and segment filter, beside the previous month's.
SELECT grid.*,
       sum(if(entries.month_start = grid.month_start, yen, 0))::DECIMAL(30, 4) AS gross_jpy,
       sum(if(entries.month_start < grid.month_start, yen, 0))::DECIMAL(30, 4) AS prev_gross_jpy
FROM (FROM {{ledger_year_months}}, {{segment_filters}}) AS grid
LEFT JOIN (SELECT month_start, segment, sum(yen) AS yen FROM {{marked_entries}} GROUP BY ALL) AS entries
    ON date_diff('month', entries.month_start, grid.month_start) IN (0, 1) AND segment_filter IN ('total', segment)
GROUP BY ALL
