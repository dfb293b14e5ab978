-- A disposal costs what the lots cost that its stretch of the acquired units overlaps.
WITH stretches AS MATERIALIZED (
    SELECT *, if(sign = 1, amount, removed) AS units,
           sum(units) OVER (PARTITION BY account_name, currency, sign ORDER BY step) AS high, high - units AS low
    FROM {{coin_trade_states}}
)
SELECT sale.id, sale.account_name, sale.currency, sale.removed AS covered,
       (sale.amount - sale.removed)::DECIMAL(20, 8) AS uncovered, sale.jpy_amount AS proceeds_jpy,
       coalesce(sum(
           (least(sale.high, lot.high) - greatest(sale.low, lot.low))::DOUBLE * lot.jpy_amount / lot.amount::DOUBLE
       ), 0) AS cost_jpy
FROM stretches AS sale
LEFT JOIN stretches AS lot
    ON lot.sign = 1 AND lot.account_name = sale.account_name AND lot.currency = sale.currency
    AND lot.low < sale.high AND sale.low < lot.high
WHERE sale.sign = -1
GROUP BY ALL
