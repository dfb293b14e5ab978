-- All twelve months of every year in the ledger.
SELECT make_date(year, number, 1) AS month_start
FROM (SELECT DISTINCT year(trade_date) AS year FROM ledger), range(1, 13) AS months(number)
