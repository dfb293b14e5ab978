-- Fiat rates with one-month gaps filled.
WITH months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE
               AS month
    FROM fx_monthly
)
SELECT codes.currency, month AS month_start, arg_max(rate_month_avg, fx.month_start) AS jpy_rate,
       max(fx.month_start) AS rate_month,
       CASE WHEN rate_month = month THEN 'own' WHEN rate_month < month THEN 'carried' ELSE 'missing' END AS status
FROM (SELECT DISTINCT currency, month FROM fx_monthly, months) AS codes
LEFT JOIN fx_monthly AS fx
    ON fx.currency = codes.currency AND rate_month_avg > 0 AND date_diff('month', fx.month_start, month) IN (0, 1)
GROUP BY codes.currency, month
