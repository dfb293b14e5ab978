-- The marked entries with their month's rate.
SELECT entries.*, if(currency = 'JPY', 1, jpy_rate)::DECIMAL(20, 8) AS month_rate,
       coalesce(month_rate > 0, false) AS has_rate
FROM {{marked_entries}} AS entries LEFT JOIN {{monthly_jpy_rates}} AS rates USING (currency, month_start)
