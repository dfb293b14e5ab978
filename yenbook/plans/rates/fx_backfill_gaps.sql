-- Of all months and currencies that time series were fetched for, the pairs without a rate.
WITH asked AS (
    SELECT symbol, date_trunc('month', request_date)::DATE AS month, fault
    FROM {{checked_payloads}}
    WHERE kind = 'timeseries' AND base = 'JPY'
),
found AS (SELECT currency, month_start FROM {{fx_backfill}} WHERE action <> 'kept'),
currencies AS (SELECT currency FROM found UNION SELECT symbol FROM asked WHERE symbol IS NOT NULL),
gaps AS (SELECT currency, month AS month_start FROM asked LEFT JOIN currencies ON true EXCEPT SELECT * FROM found)
SELECT currency, month_start,
       CASE WHEN count(month) = 0 THEN 'not_fetched' WHEN count(fault) = count(month) THEN 'fetch_failed'
            ELSE 'no_samples' END AS reason
FROM gaps LEFT JOIN asked ON month = month_start AND (symbol = currency OR symbol IS NULL)
GROUP BY currency, month_start
