-- The entries that loading the typed requests adds.
SELECT entry_id AS id, source_hash, trade_date, account_name, flow_type, category_name, category2_name, amount,
       currency, rate, jpy_amount, content, memo, segment
FROM {{manual_entry_load}} AS receipts JOIN {{entry_validation}} AS fields USING (request_id)
WHERE status = 'created'
