-- The fiat table after the backfill of monthly averages.
WITH fresh AS (
    SELECT currency, month_start, try_cast(mean_of_inverse AS DECIMAL(20, 8)) AS rate
    FROM {{fx_average_methods}}
    WHERE rate IS NOT NULL
)
SELECT currency, month_start, coalesce(rate, rate_month_avg)::DOUBLE AS rate_month_avg,
       coalesce(rate, rate_ttm)::DOUBLE AS rate_ttm, if(rate IS NULL, source, 'frankfurter') AS source,
       CASE WHEN rate IS NULL THEN 'kept' WHEN fx_monthly.currency IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fx_monthly FULL JOIN fresh USING (currency, month_start)
