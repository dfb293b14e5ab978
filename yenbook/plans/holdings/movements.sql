-- The entries that change what an account holds, with their direction.
SELECT *, if(flow_type LIKE '%IN', 1, -1) AS direction
FROM {{marked_entries}}
WHERE flow_type IN ('IN', 'CF_IN', 'OUT', 'CF_OUT') AND amount IS NOT NULL AND NOT is_deleted AND NOT is_balance
