-- The ledger after its patches under the older rules, one patch at a time.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY received_at, patch_id) AS step
    FROM (
        SELECT * REPLACE (
            nullif(trim(account, {{white_space}}), '') AS account, nullif(segment, '') AS segment,
            nullif(currency, '') AS currency,
            if(flow_type IN ('IN', 'OUT', 'CF_IN', 'CF_OUT'), flow_type, NULL) AS flow_type
        )
        FROM {{read_patches}}
    )
    WHERE sound AND coalesce(
        content, memo, category_name, category2_name, amount, rate, flow_type, segment, currency, account,
        new_date::VARCHAR
    ) IS NOT NULL
),
states AS (
    SELECT *, 0::BIGINT AS patches FROM ledger
    UNION ALL
    SELECT id, coalesce(new_date, old.trade_date), coalesce(account, account_name),
           coalesce(patch.flow_type, old.flow_type), category_id,
           if(patch.category_name IS NULL, old.category_name, nullif(patch.category_name, '')),
           if(patch.category2_name IS NULL, old.category2_name, nullif(patch.category2_name, '')),
           if(patch.amount IS NULL, old.amount, new_amount), coalesce(patch.currency, old.currency),
           if(patch.rate IS NULL, old.rate, new_rate),
           CASE WHEN coalesce(patch.amount, patch.rate) IS NULL THEN jpy_amount
                WHEN coalesce(new_amount, old.amount) IS NULL OR coalesce(new_rate, old.rate) IS NULL THEN jpy_amount
                ELSE try((coalesce(new_amount, old.amount) * coalesce(new_rate, old.rate))::DECIMAL(20, 4)) END,
           coalesce(patch.content, old.content), coalesce(patch.memo, old.memo), source, source_hash,
           coalesce(patch.segment, old.segment), step
    FROM states AS old JOIN steps AS patch ON entry_id = id AND step = patches + 1
)
SELECT * FROM states QUALIFY patches = max(patches) OVER (PARTITION BY id)
