-- The latest positive quote against the yen per kind, currency and day.
SELECT kind, currency, date_trunc('month', quote_date)::DATE AS month_start, quote_date, quote
FROM {{landed_quotes}}
WHERE base = 'JPY' AND currency <> 'JPY' AND quote > 0
QUALIFY row_number() OVER (PARTITION BY kind, currency, quote_date ORDER BY fetched_at DESC, payload_id DESC) = 1
