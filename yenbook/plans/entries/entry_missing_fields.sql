-- The required fields that each typed entry lacks, or else its value in whole yen.
WITH checked AS (
    SELECT *,
           concat_ws(',',
               if(request_id IN (SELECT request_id FROM entry_requests WHERE trim(trade_date, {{white_space}}) <> ''),
                   NULL, 'trade_date'),
               if(account_name IS NULL, 'account_name', NULL), if(flow_type IS NULL, 'flow_type', NULL),
               if(amount IS NULL, 'amount', NULL), if(currency IS NULL, 'currency', NULL),
               if(segment IS NULL, 'segment', NULL)
           ) AS missing
    FROM {{entry_validation}}
)
SELECT request_id, missing, len(regexp_extract_all(missing, '\w+'))::INT AS missing_count,
       CASE WHEN missing <> '' THEN NULL WHEN currency = 'JPY' THEN amount::DECIMAL(24, 8)
            ELSE try(floor(amount * supplied_rate + 0.5)::DECIMAL(24, 8)) END AS jpy_amount
FROM checked
