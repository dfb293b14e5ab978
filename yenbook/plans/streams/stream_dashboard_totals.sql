-- Income, spending and net flow per month and segment.
SELECT month_start, segment, count(*) AS entries, sum(if(sign = 1, yen, 0))::DECIMAL(30, 4) AS in_jpy,
       sum(if(sign = -1, yen, 0))::DECIMAL(30, 4) AS out_jpy, sum(sign * yen)::DECIMAL(30, 4) AS net_jpy
FROM {{marked_entries}}
WHERE on_dashboard AND sign <> 0
GROUP BY ALL
