-- Holdings and cost after every coin trade.
SELECT id, account_name, currency, held AS units_held, cost AS cost_held_jpy, released AS cost_released_jpy
FROM {{coin_trade_states}}
