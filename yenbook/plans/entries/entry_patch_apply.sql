-- The ledger with each edited entry in its last version.
WITH edited AS (
    SELECT id, last.trade_date, last.account_name, last.flow_type, category_id, category_name, last.category2_name,
           last.amount, last.currency, last.rate, last.jpy_amount, last.content, last.memo, source, source_hash,
           last.segment, version_no::BIGINT AS patches
    FROM {{entry_version_history}} AS last JOIN ledger USING (id)
    WHERE valid_to IS NULL
)
SELECT * FROM edited
UNION ALL BY NAME
SELECT *, 0 AS patches FROM ledger ANTI JOIN edited USING (id)
