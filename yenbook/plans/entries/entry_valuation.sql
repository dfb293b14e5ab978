-- The rate, yen value and hash of each valid typed entry.
WITH priced AS (
    SELECT valid.*, coalesce(supplied_rate, if(valid.currency = 'JPY', 1, jpy_rate))::DECIMAL(20, 8) AS rate
    FROM {{entry_validation}} AS valid
    LEFT JOIN {{monthly_jpy_rates}} AS rates
        ON rates.currency = valid.currency AND month_start = date_trunc('month', trade_date)
    WHERE reject_reason IS NULL
),
accepted AS (
    SELECT request_id, rate, if(supplied_rate IS NULL, 'table', 'supplied') AS rate_origin,
           try((amount * rate)::DECIMAL(20, 4)) AS jpy_amount,
           md5(array_to_string([coalesce(text, '') FOR text IN [
               'manual', trade_date::VARCHAR, account_name, flow_type, category_name, category2_name,
               regexp_replace(amount::VARCHAR, '\.?0+$', ''), currency, regexp_replace(rate::VARCHAR, '\.?0+$', ''),
               content, memo, segment
           ]], ':')) AS source_hash
    FROM priced
    WHERE rate > 0 AND jpy_amount IS NOT NULL
)
SELECT request_id,
       CASE WHEN coalesce(priced.rate, 0) <= 0 THEN 'rate'
            WHEN jpy_amount IS NULL THEN 'jpy_amount' END AS reject_reason,
       accepted.rate, rate_origin, jpy_amount, source_hash
FROM priced LEFT JOIN accepted USING (request_id)
