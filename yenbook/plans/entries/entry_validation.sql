-- Typed entries, normalized, with the first rule each breaks.
WITH trimmed AS (
    SELECT DISTINCT request_id, nullif(trim(COLUMNS(* EXCLUDE (request_id, received_at, spaces)), spaces), '') AS '\0'
    FROM (SELECT *, {{white_space}} AS spaces FROM entry_requests)
),
read AS (
    SELECT *,
           [if(regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(n AS DECIMAL(20, 8)), NULL)
            FOR n IN [amount, rate]] AS numbers,
           nullif(regexp_replace(upper(currency), '[^A-Z]', '', 'g'), '') AS letters
    FROM trimmed
),
normalized AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(trade_date, '\d{4}-\d\d-\d\d') AND trade_date >= '0001'
                THEN try_cast(trade_date AS DATE) END AS trade_date,
           account_name,
           CASE WHEN upper(flow_type) IN ('IN', 'OUT', 'CF_IN', 'CF_OUT') THEN upper(flow_type)
                WHEN upper(flow_type) IN ('CF', 'CASHFLOW', 'キャッシュフロー') THEN 'CF_IN' END AS flow_type,
           category_name, category2_name, numbers[1] AS amount,
           coalesce({{currency_aliases}}[letters], letters) AS currency,
           numbers[2] AS supplied_rate, content, memo,
           if(list_contains(map_values({{segment_labels}}), segment), segment, {{segment_labels}}[segment]) AS segment
    FROM read
)
SELECT request_id,
       CASE WHEN trade_date IS NULL THEN 'trade_date' WHEN account_name IS NULL THEN 'account_name'
            WHEN flow_type IS NULL THEN 'flow_type' WHEN coalesce(amount, 0) <= 0 THEN 'amount'
            WHEN currency IS NULL THEN 'currency' END AS reject_reason,
       * EXCLUDE (request_id)
FROM normalized
