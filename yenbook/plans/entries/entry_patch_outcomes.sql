-- Whether each patch applies.
WITH counted AS (
    SELECT *, list_count([
               content, memo, if(flow_type IN ('IN', 'OUT'), flow_type, NULL), nullif(segment, ''),
               nullif(category2_name, ''), nullif(currency, ''), nullif(account, ''), nullif(trade_date, ''),
               nullif(amount, ''), nullif(rate, '')
           ])::INT AS fields_set
    FROM {{read_patches}}
)
SELECT patch_id, entry_id,
       CASE WHEN fields_set = 0 THEN 'empty' WHEN NOT sound THEN 'invalid'
            WHEN entry_id IN (SELECT id FROM ledger) THEN 'applied' ELSE 'not_found' END AS status,
       fields_set
FROM counted
