-- Average rates of the four default currencies.
SELECT strftime(month_start, '%Y-%m') AS year_month, month(month_start) || '月' AS month_label,
       max(rate_month_avg) FILTER (upper(currency) = 'USD') AS usd,
       max(rate_month_avg) FILTER (upper(currency) = 'AED') AS aed,
       max(rate_month_avg) FILTER (upper(currency) = 'NTD') AS ntd,
       max(rate_month_avg) FILTER (upper(currency) = 'EUR') AS eur
FROM {{rate_table_months}} AS months LEFT JOIN fx_monthly USING (month_start)
GROUP BY month_start
