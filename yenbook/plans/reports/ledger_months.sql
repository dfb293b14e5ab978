-- Every month from the ledger's first entry to its last.
SELECT unnest(generate_series(date_trunc('month', min(trade_date)), max(trade_date), INTERVAL 1 MONTH))::DATE
           AS month_start
FROM ledger
