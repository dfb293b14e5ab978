-- Each account's monthly net flow and its change.
WITH entries AS (SELECT * FROM {{marked_entries}} WHERE segment IS NOT NULL AND NOT is_transfer),
lives AS (
    SELECT account_name, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM entries
    GROUP BY account_name
)
SELECT account_name, month_start, coalesce(sum(sign * yen), 0)::DECIMAL(30, 4) AS net_jpy,
       lag(net_jpy, 1, 0) OVER (PARTITION BY account_name ORDER BY month_start) AS prev_net_jpy,
       (net_jpy - prev_net_jpy)::DECIMAL(30, 4) AS diff_jpy
FROM lives LEFT JOIN entries USING (account_name, month_start)
GROUP BY account_name, month_start
