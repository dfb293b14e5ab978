-- Three monthly averages of the daily time series.
SELECT currency, month_start, count(*) AS days, avg(1 / quote) AS mean_of_inverse, 1 / avg(quote) AS inverse_of_mean,
       avg(1 / quote) FILTER (quote_date IN (month_start, month_start + 14, last_day(month_start))) AS three_point
FROM {{daily_yen_quotes}}
WHERE kind = 'timeseries'
GROUP BY ALL
