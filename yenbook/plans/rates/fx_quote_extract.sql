-- The daily fiat quotes.
SELECT payload_id, quote_date, currency, kind, base, quote, quote > 0 AS is_positive FROM {{landed_quotes}}
