-- Control totals per month.
SELECT month_start, count(*) AS entries, min(id) AS min_id, max(id) AS max_id,
       sum(yen)::DECIMAL(30, 4) AS total_jpy,
       count(*) - count(memo) AS null_memos, count(*) FILTER (memo = '') AS empty_memos
FROM {{marked_entries}}
GROUP BY month_start
