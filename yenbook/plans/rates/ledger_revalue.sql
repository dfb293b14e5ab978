-- Every entry at its month's rate.
SELECT id, trade_date, currency, amount, if(has_rate, month_rate, rate) AS rate,
       if(has_rate, try((amount * month_rate)::DECIMAL(20, 4)), jpy_amount) AS jpy_amount, has_rate AS revalued
FROM {{rated_entries}}
