-- Entries that repeat an earlier one.
SELECT id, min(id) OVER twins AS original_id, count(*) OVER twins AS group_size,
       source = arg_min(source, id) OVER twins AS same_source, jpy_amount
FROM {{marked_entries}}
WHERE NOT is_deleted
WINDOW twins AS (PARTITION BY trade_date, account_name, flow_type, currency, amount, coalesce(content, ''))
QUALIFY id <> original_id
