-- Every match of a send and a receipt, seen from both sides.
WITH legs AS {{transfer_legs}}
SELECT own.id, own.account_name, other.id AS other_id, other.account_name AS other_account,
       if(own.leg = 'send', other.trade_date - own.trade_date, own.trade_date - other.trade_date) AS days
FROM legs AS own JOIN legs AS other USING (content, currency, amount)
WHERE content <> '' AND own.leg <> other.leg AND own.account_name <> other.account_name AND days BETWEEN 0 AND 3
