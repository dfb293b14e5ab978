-- The fiat table with the stablecoins pegged to the dollar.
WITH pegs AS (
    SELECT * REPLACE (unnest(['USDT', 'USDC']) AS currency, 'peg-USD' AS source) FROM fx_monthly WHERE currency = 'USD'
)
SELECT *, 'updated' AS action FROM pegs SEMI JOIN fx_monthly USING (currency, month_start)
UNION ALL
SELECT *, 'inserted' FROM pegs ANTI JOIN fx_monthly USING (currency, month_start)
UNION ALL
SELECT *, 'kept' FROM fx_monthly ANTI JOIN pegs USING (currency, month_start)
