-- The unfiltered period summary with the number of entries listed under it.
SELECT strftime(month_start, '%Y-%m') AS month, in_jpy, out_jpy, total_jpy, prev_total_jpy, mom_diff_jpy,
       count(id) AS listed_entries
FROM {{period_summary}} AS summary LEFT JOIN {{entry_listing}} AS listing USING (month_start)
WHERE segment_filter = 'total' AND currency_filter = 'ALL'
GROUP BY ALL
