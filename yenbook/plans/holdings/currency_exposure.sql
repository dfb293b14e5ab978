-- Month-end holdings per foreign currency.
WITH held AS (
    SELECT currency, months.month_start, sum(direction * amount)::DECIMAL(30, 8) AS units,
           sum(direction * yen)::DECIMAL(30, 4) AS booked_jpy
    FROM {{ledger_months}} AS months JOIN {{movements}} AS moved ON moved.month_start <= months.month_start
    WHERE currency <> 'JPY'
    GROUP BY ALL
)
SELECT held.*, CASE WHEN jpy_rate > 0 THEN units::DOUBLE * jpy_rate END AS market_jpy
FROM held LEFT JOIN {{monthly_jpy_rates}} AS rates USING (currency, month_start)
