-- The ledger after a commit. Any new ids above the old ones would do; these follow the staged order.
WITH written AS (
    SELECT coalesce(
               ledger_id,
               (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (PARTITION BY ledger_id ORDER BY staged_id)
           ) AS id,
           clean.trade_date, clean.account_name, clean.flow_type, booked.category_id, clean.category_name,
           clean.category2_name, clean.amount, clean.currency, valued.rate, valued.jpy_amount, clean.content,
           clean.memo, 'csv' AS source, kept.source_hash, clean.segment,
           if(ledger_id IS NULL, 'inserted', 'updated') AS action
    FROM {{statement_dedupe}} AS kept
    JOIN {{statement_normalize}} AS clean ON clean.id = staged_id
    JOIN {{statement_valuation}} AS valued ON valued.id = staged_id
    LEFT JOIN ledger AS booked ON booked.id = ledger_id
)
SELECT * FROM written
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM ledger ANTI JOIN written USING (source_hash)
