-- Foreign-currency entries at the latest daily quote of the past week.
SELECT id, trade_date, ledger.currency, jpy_amount, max(quotes.quote_date) AS quote_date,
       1 / arg_max(quote, quotes.quote_date) AS day_rate, amount * day_rate AS day_jpy
FROM ledger
LEFT JOIN {{daily_yen_quotes}} AS quotes
    ON kind = 'timeseries' AND quotes.currency = if(ledger.currency IN ('USDT', 'USDC'), 'USD', ledger.currency)
    AND trade_date - quotes.quote_date BETWEEN 0 AND 7
WHERE ledger.currency <> 'JPY'
GROUP BY id, trade_date, ledger.currency, jpy_amount, amount
