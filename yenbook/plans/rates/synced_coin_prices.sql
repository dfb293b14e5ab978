-- The coin prices after a sync of all months.
SELECT symbol, month_start, coalesce(price, usd_month_avg) AS usd_month_avg
FROM crypto_monthly FULL JOIN (
    SELECT * FROM {{mean_coin_prices}} WHERE symbol IN (SELECT code FROM {{currency_universe}} WHERE kind = 'crypto')
) USING (symbol, month_start)
