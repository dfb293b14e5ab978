-- Every stored rate beside all that was observed for its code and month.
WITH quotes AS MATERIALIZED (
    SELECT DISTINCT payload_id, base, quote_date, currency, quote FROM {{landed_quotes}} WHERE quote > 0
),
legs AS (
    SELECT payload_id, quote_date, currency, quote FROM quotes WHERE currency != base
    UNION
    SELECT payload_id, quote_date, base, 1 FROM quotes
),
observed AS (
    SELECT 'fiat' AS kind, leg.currency AS market, date_trunc('month', quote_date) AS month,
           yen.quote / leg.quote AS value
    FROM legs AS leg JOIN legs AS yen USING (payload_id, quote_date)
    WHERE yen.currency = 'JPY'
    UNION ALL
    SELECT 'crypto', symbol, date_trunc('month', make_timestamp(epoch_us(ts))), usd_price
    FROM (SELECT DISTINCT * FROM {{landed_ticks}})
    WHERE usd_price > 0
),
stored AS (
    SELECT 'fiat' AS kind, currency AS code, month_start, rate_month_avg AS stored_rate FROM fx_monthly
    UNION ALL
    SELECT 'crypto', symbol, month_start, usd_month_avg FROM crypto_monthly
)
SELECT stored.*, count(value) AS observations,
       min(value) AS low_rate, median(value) AS median_rate, max(value) AS high_rate,
       CASE WHEN coalesce(stored_rate, 0) <= 0 THEN 'no_rate' WHEN observations = 0 THEN 'unchecked'
            WHEN stored_rate < 0.99 * low_rate THEN 'too_low' WHEN stored_rate > 1.01 * high_rate THEN 'too_high'
            ELSE 'ok' END AS status
FROM stored
LEFT JOIN observed
    ON observed.kind = stored.kind AND month = month_start AND market = if(code IN ('USDT', 'USDC'), 'USD', code)
GROUP BY stored.kind, code, month_start, stored_rate
