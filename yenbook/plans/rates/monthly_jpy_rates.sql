-- The one yen rate per currency and month.
WITH dollar AS (SELECT month_start, rate_month_avg AS yen_per_dollar FROM fx_monthly WHERE currency = 'USD')
SELECT * FROM (
    SELECT currency, month_start, rate_month_avg AS jpy_rate, 'fiat' AS origin
    FROM fx_monthly
    WHERE currency NOT IN ('JPY', 'USDT', 'USDC', 'BTC', 'ETH')
    UNION
    SELECT 'JPY', month_start, 1, 'yen' FROM fx_monthly
    UNION
    SELECT unnest(['USDT', 'USDC']), month_start, yen_per_dollar, 'peg' FROM dollar
    UNION
    SELECT symbol, month_start, try((usd_month_avg * yen_per_dollar)::DECIMAL(20, 8)), 'crypto'
    FROM crypto_monthly JOIN dollar USING (month_start)
    WHERE symbol IN ('BTC', 'ETH')
)
WHERE jpy_rate IS NOT NULL
