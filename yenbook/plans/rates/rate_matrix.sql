-- The main fiat and coin rates by average and by mid rate.
WITH cells AS (
    SELECT month_start, rate_mode,
           max(rate) FILTER (currency = 'USD') AS usd, max(rate) FILTER (currency = 'EUR') AS eur,
           max(rate) FILTER (currency = 'GBP') AS gbp,
           max(usd_month_avg) FILTER (symbol = 'BTC') AS btc_usd, max(usd_month_avg) FILTER (symbol = 'ETH') AS eth_usd
    FROM (
        SELECT *, unnest(['avg', 'ttm']) AS rate_mode, unnest([rate_month_avg, rate_ttm]) AS rate
        FROM {{rate_table_months}} AS months LEFT JOIN fx_monthly USING (month_start)
        LEFT JOIN crypto_monthly USING (month_start)
    )
    GROUP BY ALL
)
SELECT strftime(month_start, '%Y-%m') AS year_month, rate_mode, usd, eur, gbp,
       nullif(usd, 0)::DOUBLE * coalesce(btc_usd, 65000) AS btc,
       nullif(usd, 0)::DOUBLE * coalesce(eth_usd, 3500) AS eth,
       btc_usd IS NULL AND btc IS NOT NULL AS btc_placeholder, eth_usd IS NULL AND eth IS NOT NULL AS eth_placeholder
FROM cells
