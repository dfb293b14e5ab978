-- The average fiat rates after a sync of all months. Pegs are left out, since valuation reads the dollar itself.
SELECT currency, month_start, coalesce(rate, rate_month_avg) AS rate_month_avg
FROM fx_monthly FULL JOIN (
    SELECT * FROM {{triangulated_rates}} WHERE currency IN (SELECT code FROM {{currency_universe}} WHERE kind = 'fiat')
) USING (currency, month_start)
