-- The monthly average from the best source with any data.
SELECT currency, month_start, MAP {'timeseries': 1, 'convert': 2, 'snapshot': 3}[kind] AS tier,
       count(*) AS days, avg(1 / quote) AS jpy_rate
FROM {{daily_yen_quotes}}
GROUP BY currency, month_start, tier
QUALIFY tier = min(tier) OVER (PARTITION BY currency, month_start)
