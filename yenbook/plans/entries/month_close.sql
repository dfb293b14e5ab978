-- The dashboard before and after edits, statements, typed entries and the rate sync, in that order.
WITH patched AS MATERIALIZED (SELECT * EXCLUDE (patches) FROM {{entry_patch_apply}}),
with_statements AS MATERIALIZED (
    WITH ledger AS (FROM patched) SELECT * EXCLUDE (action) FROM {{statement_commit}}
),
with_typed AS MATERIALIZED (
    WITH ledger AS (FROM with_statements) FROM ledger UNION ALL BY NAME FROM {{created_entries}}
),
synced AS MATERIALIZED (
    WITH ledger AS (FROM with_typed),
    fx_monthly AS MATERIALIZED {{synced_fx_rates}},
    crypto_monthly AS MATERIALIZED {{synced_coin_prices}}
    SELECT ledger.* REPLACE (revalued.jpy_amount AS jpy_amount)
    FROM ledger JOIN {{ledger_revalue}} AS revalued USING (id)
)
SELECT month_start, view_name, coalesce(opening.now_jpy, 0)::DOUBLE AS before_jpy,
       closing.now_jpy::DOUBLE AS after_jpy, closing.prev_jpy::DOUBLE AS prev_jpy
FROM (WITH ledger AS (FROM synced) FROM {{dashboard_summary}}) AS closing
LEFT JOIN {{dashboard_summary}} AS opening USING (month_start, view_name)
