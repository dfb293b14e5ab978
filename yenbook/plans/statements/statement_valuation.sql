-- The rate and yen value of each bookable staged row.
WITH figures AS (
    SELECT clean.id, clean.trade_date, clean.currency, clean.amount, raw.jpy_amount AS file_jpy,
           clean.currency IN ('BTC', 'ETH') AS is_coin,
           clean.currency IN ('USD', 'USDT', 'USDC') AS is_dollar,
           MAP {
               'file': raw.rate,
               'table': if(clean.currency = 'JPY', 1, rates.jpy_rate),
               'fx': fx.rate_month_avg,
               'default': 1
           } AS offers
    FROM {{statement_normalize}} AS clean
    JOIN staged_rows AS raw USING (id)
    LEFT JOIN {{monthly_jpy_rates}} AS rates
        ON (rates.currency, rates.month_start) = (clean.currency, date_trunc('month', clean.trade_date)::DATE)
    LEFT JOIN fx_monthly AS fx
        ON fx.currency = upper(regexp_replace(raw.currency, '[ \x{3000}]', '', 'g'))
        AND fx.month_start = date_trunc('month', clean.trade_date)
    WHERE reject_reason IS NULL
),
chosen AS (
    SELECT *,
           CASE WHEN is_coin THEN ['table', 'file', 'fx', 'default']
                WHEN is_dollar THEN ['file', 'table']
                ELSE ['file', 'table', 'default'] END AS preference,
           coalesce([name FOR name IN preference IF offers[name] IS NOT NULL][1], 'missing') AS rate_origin,
           coalesce(offers['file'], offers['table'], if(is_coin OR is_dollar, 0, 1)) AS factor
    FROM figures
)
SELECT id, trade_date, currency, amount, offers[rate_origin]::DECIMAL(20, 8) AS rate, rate_origin,
       try(coalesce(file_jpy, amount * factor)::DECIMAL(20, 4)) AS jpy_amount
FROM chosen
