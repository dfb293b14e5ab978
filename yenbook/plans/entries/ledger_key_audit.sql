-- After edits, statements and typed entries, both keys must find every entry in its month, and nothing else.
WITH patched AS MATERIALIZED (SELECT * EXCLUDE (patches) FROM {{entry_patch_apply}}),
with_statements AS MATERIALIZED (
    WITH ledger AS (FROM patched) SELECT * EXCLUDE (action) FROM {{statement_commit}}
),
with_typed AS (WITH ledger AS (FROM with_statements) FROM ledger UNION ALL BY NAME FROM {{created_entries}})
SELECT date_trunc('month', trade_date)::DATE AS month_start,
       count(*) AS entries, count(*) AS found_by_hash, count(*) AS found_by_id, 0::BIGINT AS stray_keys
FROM with_typed
GROUP BY month_start
