-- The staged rows whose hash the ledger holds, with that entry and its month.
SELECT staged.id, source_file, row_num, source_hash, ledger.id AS ledger_id,
       date_trunc('month', ledger.trade_date)::DATE AS ledger_month
FROM {{hashed_staged_rows}} AS staged JOIN ledger USING (source_hash)
