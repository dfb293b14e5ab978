-- The edits that changed a closed month's figure, with the figure before and after.
WITH shares AS (
    SELECT id, patch_id, valid_from, valid_to, lead(patch_id) OVER (PARTITION BY id ORDER BY version_no) AS next_patch,
           date_trunc('month', trade_date)::DATE AS month_start, split_part(segment, '_', 1) AS view_name,
           if(NOT contains(memo, '削除済み') AND starts_with(category2_name, '資金移動') IS NOT TRUE,
              CASE flow_type WHEN 'IN' THEN jpy_amount WHEN 'OUT' THEN -jpy_amount END, NULL) AS flow
    FROM {{entry_version_history}}
),
changes AS (
    SELECT patch_id, month_start, view_name, id AS entry_id, received_at, sum(flow) AS change
    FROM (
        SELECT id, patch_id, valid_from AS received_at, month_start, view_name, flow FROM shares
        UNION ALL
        SELECT id, next_patch, valid_to, month_start, view_name, -flow FROM shares
    )
    WHERE patch_id IS NOT NULL AND view_name IS NOT NULL
    GROUP BY ALL
    HAVING change <> 0
),
figures AS (
    SELECT changes.*,
           coalesce(now_jpy, 0) + sum(change) OVER (PARTITION BY month_start, view_name ORDER BY received_at, patch_id)
               AS figure
    FROM changes LEFT JOIN {{dashboard_summary}} USING (month_start, view_name)
)
SELECT patch_id, month_start, view_name, entry_id, received_at, (figure - change)::DECIMAL(30, 4) AS before_jpy,
       figure::DECIMAL(30, 4) AS after_jpy, change::DECIMAL(30, 4) AS change_jpy
FROM figures
WHERE make_timestamp(epoch_us(received_at)) >= month_start + INTERVAL 2 MONTH
