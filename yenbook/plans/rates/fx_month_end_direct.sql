-- Direct month-end yen quotes as of 2025-11-20.
WITH direct AS (SELECT * FROM rate_payloads WHERE kind = 'snapshot' AND symbol = 'JPY'),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(request_date)), DATE '2025-11-20', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM direct
),
wanted AS (
    SELECT currency, month_start,
           if(DATE '2025-11-20' < last_day(month_start), month_start - 1, last_day(month_start)) AS effective_date
    FROM (SELECT base AS currency FROM direct UNION SELECT 'JPY'), months
),
latest AS (
    SELECT base AS currency, quote_date AS effective_date, arg_max(quote, (fetched_at, payload_id)) AS quote
    FROM {{landed_quotes}} AS quotes
    WHERE kind = 'snapshot' AND symbol = 'JPY' AND quotes.currency = 'JPY' AND quote > 0
    GROUP BY base, quote_date
)
SELECT wanted.*, if(currency = 'JPY', 1, quote) AS jpy_rate FROM wanted
LEFT JOIN latest USING (currency, effective_date)
