-- Every version of each edited entry.
WITH changes AS (
    SELECT entry_id AS id, patch_id, received_at, new_date AS trade_date, nullif(account, '') AS account_name,
           if(flow_type IN ('IN', 'OUT'), flow_type, NULL) AS flow_type, nullif(category2_name, '') AS category2_name,
           new_amount AS amount, nullif(currency, '') AS currency, new_rate AS rate, content, memo,
           nullif(segment, '') AS segment, coalesce(new_amount, new_rate) AS new_factor
    FROM {{read_patches}}
    WHERE patch_id IN (SELECT patch_id FROM {{entry_patch_outcomes}} WHERE status = 'applied')
),
versions AS (
    SELECT (row_number() OVER history - 1)::INT AS version_no, lead(received_at) OVER history AS valid_to,
           last_value(COLUMNS(*) IGNORE NULLS) OVER history AS '\0'
    FROM (SELECT * FROM ledger SEMI JOIN changes USING (id) UNION ALL BY NAME SELECT * FROM changes)
    WINDOW history AS (PARTITION BY id ORDER BY received_at NULLS FIRST, patch_id)
)
SELECT id, version_no, patch_id, received_at AS valid_from, valid_to, trade_date, account_name, flow_type,
       category2_name, amount, currency, rate,
       if(new_factor IS NULL, jpy_amount, try((amount * rate)::DECIMAL(20, 4))) AS jpy_amount, content, memo, segment
FROM versions
