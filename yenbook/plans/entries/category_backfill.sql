-- Category 2 for the uncategorized income of July 2025.
WITH marked AS (
    SELECT *, category_id IS NULL AND flow_type = 'IN' AND strftime(trade_date, '%Y-%m') = '2025-07' AS filled
    FROM ledger
)
SELECT id, trade_date, flow_type, if(filled, 2, category_id) AS category_id, filled FROM marked
