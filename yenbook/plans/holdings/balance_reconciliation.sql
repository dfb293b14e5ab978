-- Stated balances against the previous one plus the movements in between.
WITH balances AS (
    SELECT account_name, currency, trade_date, arg_max(amount, id) AS stated,
           lag(trade_date) OVER history AS prev_date, lag(stated) OVER history AS prev_stated
    FROM {{marked_entries}}
    WHERE is_balance AND amount IS NOT NULL AND NOT is_deleted
    GROUP BY account_name, currency, trade_date
    WINDOW history AS (PARTITION BY account_name, currency ORDER BY trade_date)
)
SELECT b.account_name, b.currency, b.trade_date, stated, prev_date,
       (prev_stated + coalesce(sum(direction * amount), 0))::DECIMAL(30, 8) AS expected,
       (stated - expected)::DECIMAL(30, 8) AS difference
FROM balances AS b
LEFT JOIN {{movements}} AS moved
    ON moved.account_name = b.account_name AND moved.currency = b.currency
    AND moved.trade_date > prev_date AND moved.trade_date <= b.trade_date
GROUP BY b.account_name, b.currency, b.trade_date, stated, prev_date, prev_stated
