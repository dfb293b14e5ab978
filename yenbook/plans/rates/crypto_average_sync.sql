-- The coin table after the sync of monthly means.
SELECT symbol, month_start, coalesce(price, usd_month_avg)::DOUBLE AS usd_month_avg, coalesce(ticks, 0) AS ticks,
       CASE WHEN price IS NULL THEN 'kept' WHEN crypto_monthly.symbol IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM crypto_monthly FULL JOIN {{mean_coin_prices}} AS fresh USING (symbol, month_start)
