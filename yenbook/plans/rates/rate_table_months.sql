-- All twelve months of every year in the fiat table.
SELECT DISTINCT make_date(year(fx_monthly.month_start), number, 1) AS month_start
FROM fx_monthly, range(1, 13) AS months(number)
