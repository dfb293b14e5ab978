-- Every entry at its month's rate, or else the previous month's.
WITH rated AS (
    SELECT own.*, if(has_rate, month_rate, earlier.jpy_rate) AS used
    FROM {{rated_entries}} AS own
    LEFT JOIN {{monthly_jpy_rates}} AS earlier
        ON earlier.currency = own.currency AND earlier.month_start = own.month_start - INTERVAL 1 MONTH AND jpy_rate > 0
)
SELECT id, CASE WHEN has_rate THEN 'own' WHEN used IS NULL THEN 'missing' ELSE 'carried' END AS rate_status,
       coalesce(used, rate) AS rate, if(used IS NULL, jpy_amount, try((amount * used)::DECIMAL(20, 4))) AS jpy_amount
FROM rated
