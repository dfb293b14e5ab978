-- Month-end yen rates from euro snapshots.
WITH quotes AS (
    SELECT * FROM {{landed_quotes}}
    WHERE kind = 'snapshot' AND base = 'EUR' AND quote_date = last_day(quote_date) AND quote > 0
)
SELECT other.currency, date_trunc('month', other.quote_date)::DATE AS month_start,
       try_cast((yen.quote / other.quote)::VARCHAR AS DECIMAL(20, 8)) AS rate
FROM quotes AS yen JOIN quotes AS other USING (payload_id, fetched_at)
WHERE yen.currency = 'JPY' AND other.currency <> 'JPY' AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY other.currency, other.quote_date ORDER BY fetched_at DESC, payload_id DESC) = 1
