-- Coin trades with the holdings and their moving average cost after each, one trade at a time.
WITH RECURSIVE trades AS MATERIALIZED (
    SELECT id, account_name, currency, sign, amount, jpy_amount,
           row_number() OVER (PARTITION BY account_name, currency ORDER BY trade_date, id) AS step
    FROM {{marked_entries}}
    WHERE currency IN ('BTC', 'ETH') AND sign <> 0 AND amount > 0 AND jpy_amount IS NOT NULL
        AND NOT is_deleted AND NOT is_transfer
),
states AS (
    SELECT DISTINCT account_name, currency, 0::BIGINT AS step, 0::DECIMAL(20, 8) AS removed, 0::DOUBLE AS released,
           0::DECIMAL(30, 8) AS held, 0::DOUBLE AS cost
    FROM trades
    UNION ALL
    SELECT account_name, currency, trades.step,
           if(sign = 1, 0, least(amount, held)) AS removing,
           if(removing = 0, 0, cost * removing::DOUBLE / held::DOUBLE) AS releasing,
           if(sign = 1, held + amount, held - removing) AS holding,
           CASE WHEN sign = 1 THEN cost + jpy_amount WHEN holding = 0 THEN 0
                ELSE cost * holding::DOUBLE / held::DOUBLE END
    FROM states JOIN trades USING (account_name, currency)
    WHERE trades.step = states.step + 1
)
SELECT * FROM trades JOIN states USING (account_name, currency, step)
