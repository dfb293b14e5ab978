-- The balance after every movement.
SELECT id, account_name, currency, trade_date, (direction * amount)::DECIMAL(20, 8) AS signed_amount,
       sum(signed_amount) OVER (PARTITION BY account_name, currency ORDER BY trade_date, id)::DECIMAL(30, 8) AS balance
FROM {{movements}}
