-- Every value of the edited ledger that a commit would change, with the edit that set it.
WITH patched AS MATERIALIZED (SELECT * EXCLUDE (patches) FROM {{entry_patch_apply}}),
committed AS MATERIALIZED (WITH ledger AS (FROM patched) SELECT * EXCLUDE (action) FROM {{statement_commit}}),
printed AS (
    SELECT state, id, source_hash AS hash, COLUMNS(* EXCLUDE (state, id, amount, rate, jpy_amount))::VARCHAR,
           regexp_replace(COLUMNS('^(amount|rate|jpy_amount)$')::VARCHAR, '\.?0+$', '') AS '\1'
    FROM (SELECT 'old' AS state, * FROM patched UNION ALL BY NAME SELECT 'new' AS state, * FROM committed)
),
cells AS (FROM printed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (state, id, hash))))),
settings AS (
    SELECT entry_id, patch_id, received_at, unnest([
        if(trade_date != '', 'trade_date', NULL),
        if(account != '', 'account_name', NULL),
        if(flow_type IN ('IN', 'OUT'), 'flow_type', NULL),
        if(category2_name != '', 'category2_name', NULL),
        if(amount != '', 'amount', NULL),
        if(currency != '', 'currency', NULL),
        if(rate != '', 'rate', NULL),
        if(amount != '' OR rate != '', 'jpy_amount', NULL),
        if(content IS NOT NULL, 'content', NULL),
        if(memo IS NOT NULL, 'memo', NULL),
        if(segment != '', 'segment', NULL)
    ]) AS column_name
    FROM entry_patches
    WHERE patch_id IN (SELECT patch_id FROM {{entry_patch_outcomes}} WHERE status = 'applied')
),
lost AS (
    SELECT entry_id AS id, column_name, last(patch_id ORDER BY received_at, patch_id) AS lost_patch_id
    FROM settings
    GROUP BY entry_id, column_name
)
SELECT id AS entry_id, column_name, before.value AS old_value, later.value AS new_value, staged_id, lost_patch_id,
       column_name = 'memo' AND contains(coalesce(before.value, ''), '削除済み')
           AND NOT contains(coalesce(later.value, ''), '削除済み') AS revives
FROM cells AS before
JOIN cells AS later USING (id, column_name)
JOIN {{statement_dedupe}} AS kept ON kept.source_hash = before.hash
LEFT JOIN lost USING (id, column_name)
WHERE before.state = 'old' AND later.state = 'new' AND before.value IS DISTINCT FROM later.value
