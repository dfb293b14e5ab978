-- Entries with suspect figures.
SELECT id,
       CASE WHEN amount IS NULL OR rate IS NULL OR jpy_amount IS NULL THEN 'incomplete'
            WHEN rate <= 0 THEN 'bad_rate'
            WHEN rate = 1 AND currency <> 'JPY' THEN 'default_rate'
            WHEN try(abs(jpy_amount - amount * rate) > 1) IS NOT FALSE THEN 'product_mismatch'
            WHEN has_rate AND abs(rate - month_rate) > month_rate * 0.05 THEN 'off_table' END AS finding,
       trade_date, currency, amount, rate, jpy_amount, month_rate
FROM {{rated_entries}}
WHERE finding IS NOT NULL
