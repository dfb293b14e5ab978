-- Each month's list of average rates.
SELECT strftime(month_start, '%Y-%m') AS year_month, count(code)::INT AS currencies,
       coalesce(list({'currency': code, 'rate': rate} ORDER BY code) FILTER (code IS NOT NULL), []) AS rates
FROM {{rate_table_months}} AS months
LEFT JOIN (SELECT month_start, upper(currency) AS code, max(rate_month_avg) AS rate FROM fx_monthly GROUP BY ALL)
    USING (month_start)
GROUP BY month_start
