-- The fiat table after the month-end sync.
SELECT currency, month_start, coalesce(rate, rate_month_avg)::DOUBLE AS rate_month_avg,
       coalesce(rate, rate_ttm)::DOUBLE AS rate_ttm, if(rate IS NULL, source, 'fixer-monthend') AS source,
       CASE WHEN rate IS NULL THEN 'kept' WHEN fx_monthly.currency IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fx_monthly FULL JOIN {{triangulated_rates}} AS fresh USING (currency, month_start)
